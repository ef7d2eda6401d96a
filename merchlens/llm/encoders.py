"""Tokenizer files as encoders of whole Arrow text columns.

Executors get the tokenizer's bytes from the plan, so only the driver needs the
file.  Text is encoded piece by piece, a piece being a word, or a part of one
up to its next mark, with the white space before it; the library encodes every
distinct piece once per worker and the rest is looked up.  Texts whose pieces depend on their neighbours (they hold
special-token strings or white space outside ASCII) are encoded whole.
"""

from __future__ import annotations

import os
import re
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from merchlens.llm.words import IS_SPACE, segment_hashes, text_bytes

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_500_000
#: White space that the byte-wise word split does not know.
WIDE_SPACE = "[" + "".join(map(chr, [
    *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])) + "]"

#: ASCII letters, and the other ASCII characters that are no white space.
LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
MARK = np.array([32 < c < 127 and not chr(c).isalpha() for c in range(256)])


class TokenizerFile(NamedTuple):
    """A tokenizer's bytes and kind: ``json`` (tokenizers) or ``model`` (sentencepiece)."""

    data: bytes
    kind: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls(file.read(), path.rsplit(".", 1)[-1])

    @property
    def version(self) -> str:
        return sha256(self.data).hexdigest()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Token ids of text columns, each distinct piece encoded once.

    ``encode`` gives the ids of a list of pieces; texts that match ``whole`` are
    given to it uncut.  A piece ends before white space (``space``) and where an
    ASCII letter is followed by a byte of ``mark``.  ``known`` holds pieces
    encoded beforehand: their hashes in order, first id, number of ids, and ids.
    """

    def __init__(self, encode, whole: str = "", space: np.ndarray = IS_SPACE, mark: np.ndarray = MARK, known: tuple | None = None):
        self._encode, self._whole, self._space, self._mark, self._known = encode, whole, space, mark, known
        self._forget()

    def _forget(self) -> None:
        none = np.zeros(0, np.int32)
        self._hashes, self._first, self._size, ids = self._known or (np.zeros(0, np.uint64), none, none, np.zeros(0, np.uint32))
        self._ids, self._used = np.concatenate([ids, np.zeros(1 << 16, np.uint32)]), len(ids)
        self._full = len(self._hashes) + REMEMBERED

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece begins and ends; together they cover all texts."""
        first = np.zeros(len(data) + 1, dtype=bool)
        first[1:-1] = (self._space[data[1:]] & ~self._space[data[:-1]]) | (self._mark[data[1:]] & LETTER[data[:-1]])
        first[offsets] = True
        begins = np.flatnonzero(first[:-1])
        return begins, np.append(begins[1:], len(data))[: len(begins)]

    def _keep(self, lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in lists], dtype=np.int64)
        new = np.fromiter((i for x in lists for i in x), np.uint32, int(sizes.sum()))
        while self._used + len(new) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(new)] = new
        first = self._used + np.cumsum(sizes) - sizes
        self._used += len(new)
        return first, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and the last ends."""
        column = pc.fill_null(column, "")
        if len(self._hashes) > self._full:
            self._forget()
        whole = np.zeros(len(column), dtype=bool)
        if self._whole:
            whole = pc.match_substring_regex(column, self._whole).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(column)
        begins, stops = self.pieces(data, offsets)
        of = np.searchsorted(offsets, begins, side="right") - 1
        split = ~whole[of]
        begins, stops, of = begins[split], stops[split], of[split]

        hashes, example, inverse = np.unique(segment_hashes(data, begins, stops), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero(np.append(self._hashes, np.uint64(0))[at] != hashes) if len(self._hashes) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            first, sizes = self._keep(self._encode([raw[a:b].decode() for a, b in zip(begins[example[new]], stops[example[new]])]))
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._first = np.insert(self._first, at[new], first)
            self._size = np.insert(self._size, at[new], sizes)
            at = np.searchsorted(self._hashes, hashes)
        first, size = self._first[at][inverse].astype(np.int64), self._size[at][inverse].astype(np.int64)

        if whole.any():
            rows = np.flatnonzero(whole)
            more_first, more_size = self._keep(self._encode(column.take(pa.array(rows)).to_pylist()))
            of = np.concatenate([of, rows])
            order = np.argsort(of, kind="stable")
            of, first, size = of[order], np.concatenate([first, more_first])[order], np.concatenate([size, more_size])[order]
        ends = np.cumsum(size)
        ids = self._ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(of, np.arange(len(column) + 1))]


def load(file: TokenizerFile) -> PieceEncoder:
    """The library's ids for ``file``, without added begin, end or special tokens."""
    if file.kind == "json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(file.data.decode())
        library.no_truncation()
        library.no_padding()
        special = [re.escape(token.content) for token in library.get_added_tokens_decoder().values()]
        return PieceEncoder(
            lambda texts: [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)], "|".join([WIDE_SPACE, *special])
        )
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=file.data)
    return PieceEncoder(lambda texts: library.encode(texts, num_threads=1), ".|\n")


_LOADED: dict[str, PieceEncoder] = {}


def encoder(file: TokenizerFile) -> PieceEncoder:
    """The worker's encoder for ``file``, loaded once."""
    if file.version not in _LOADED:
        _LOADED[file.version] = load(file)
    return _LOADED[file.version]
