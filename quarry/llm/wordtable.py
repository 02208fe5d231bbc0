"""Encodings of words, remembered compactly and looked up for whole blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quarry.llm.textarrays import RangeHasher, blocks, utf8


class WordTable:
    """Turns texts into ids word by word, where a word is a run of bytes
    without spaces and the spaces in front of it.

    Words are known by their 64-bit hash.  Their ids lie one behind the other
    in one array, so millions of words take little memory.  A subclass says how
    new words are encoded.
    """

    def __init__(self, remembered: int = 4_000_000):
        self._most = remembered
        self._forget()

    def encode_words(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one behind the other, and how many each has."""
        raise NotImplementedError

    def whole(self, text: str) -> np.ndarray | None:
        """Ids of a text that cannot be encoded word by word, else None."""
        return None

    def _forget(self) -> None:
        self._hash, self._at, self._n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, found: list[bytes]) -> None:
        ids, n = self.encode_words(found)
        where = np.searchsorted(self._hash, hashes)
        self._at = np.insert(self._at, where, len(self._ids) + np.cumsum(n) - n)
        self._n = np.insert(self._n, where, n)
        self._hash = np.insert(self._hash, where, hashes)
        self._ids = np.concatenate([self._ids, ids])

    def block(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each text of a block of UTF-8 bytes."""
        if not len(data):
            return [np.zeros(0, "<u4")] * (len(offsets) - 1)
        begins = np.zeros(len(data) + 1, bool)
        space = data == 0x20
        begins[:-1] = space
        begins[1:-1] &= ~space[:-1]
        begins[offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        # Distinct words in ascending order: their look-up walks the table once.
        hashes, pick, which = np.unique(RangeHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._hash) + len(hashes) > self._most:
            self._forget()
        at = np.searchsorted(self._hash, hashes)
        new = np.append(self._hash, ~hashes[-1:])[at] != hashes
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[pick[new]].tolist(), ends[pick[new]].tolist())])
            at = np.searchsorted(self._hash, hashes)
        n, begin = self._n[at][which], self._at[at][which]
        ahead = np.concatenate([[0], np.cumsum(n, dtype=np.int64)])
        ids = self._ids[np.repeat(begin - ahead[:-1], n) + np.arange(ahead[-1])]
        edges = ahead[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a column; null counts as empty."""
        data, offsets = utf8(column)
        # Long blocks: each looks its distinct words up once.
        for i, j in blocks(offsets, 1 << 21):
            for k, ids in enumerate(self.block(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]), i):
                whole = self.whole(data[offsets[k]:offsets[k + 1]].tobytes().decode())
                yield ids if whole is None else whole
