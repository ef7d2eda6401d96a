"""Text-corpus preparation: extraction, quality, de-duplication, tokens and archives."""
