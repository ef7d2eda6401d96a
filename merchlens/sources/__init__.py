"""Readers and writers: tables with declared schemas, delimited text, exports and run publishing."""
