"""Licence notices inside documents.

Templates are retrieved by MinHash: each text's three-word shingles are cut into
blocks, from its first word on, and two neighbouring blocks are a window, so
windows overlap by half and one of them holds any notice that is no longer than a
block.  Block lengths double, and a template is looked for with the shortest
blocks that are no shorter than itself.  A window at most four times as long as the template shares each of
64 min-wise keys with a chance of at least 1/4, so it misses all of them with a
chance of 1e-8.  Retrieved templates are verified: the share of their shingles
that the window holds must reach 0.8.  Of several windows the one with the largest
share counts, the first of equal ones.  What is found in a text depends on
that text alone.

Words are runs without ASCII white space, A-Z lower-cased, without signs at
their ends.  Null and empty texts hold no notice.  Repeated rows are scanned one
by one; a template found in several places counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textarrays import LOWER, RangeHasher, blocks, mix, utf8, words
from quarry.session import table

SHINGLE = 3
KEYS = 64
CONTAINED = 0.8

# Public licence notices as they stand in files.
TEMPLATES = {
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "mit": "Released under the MIT License.",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
                "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
                "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
                "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
                "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
                "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
                "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
                "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
                "SOFTWARE.",
    "bsd-2-clause-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                         "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
                         "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
                         "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                         "other materials provided with the distribution.",
    "bsd-3-clause-addition": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                             "promote products derived from this software without specific prior written permission.",
    "unlicense-text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                      "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                      "purpose, commercial or non-commercial, and by any means.",
    "all-rights-reserved": "All rights reserved.",
}

_rng = np.random.default_rng(11)
_PLACE = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTOR = _rng.integers(1, 2**32, KEYS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, KEYS, dtype=np.uint32)
_IS_WORD_SIGN = np.ones(256, bool)
_IS_WORD_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block of texts and the first one of each text; the
    last words of a text begin no shingle."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    kept = np.concatenate([[0], np.cumsum(_IS_WORD_SIGN[data])])
    sign = np.flatnonzero(_IS_WORD_SIGN[data])
    full = kept[ends] > kept[starts]
    starts, ends = starts.copy(), ends.copy()
    starts[full], ends[full] = sign[kept[starts[full]]], sign[kept[ends[full]] - 1] + 1
    w = RangeHasher(data)(starts, ends)
    runs = np.zeros(max(0, len(w) - SHINGLE + 1), np.uint64)
    for p in range(SHINGLE):
        runs += w[p:p + len(runs)] * _PLACE[p]
    inside = np.ones(len(runs), bool)
    for cut in first[1:-1]:
        inside[max(0, cut - SHINGLE + 1):cut] = False
    count = np.concatenate([[0], np.cumsum(inside)])
    return mix(runs[inside]), count[np.minimum(first, len(runs))]


def keyed(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes as each of the min-wise keys sees them."""
    part = (hashes >> np.uint64(32)).astype(np.uint32)
    for factor, shift in zip(_FACTOR, _SHIFT):
        yield part * factor + shift


def groups(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the items of each text into groups of `size`: where each group
    begins, and the first group of each text.  No group spans two texts."""
    n = -(-np.diff(first) // size)
    edge = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    return first[text] + (np.arange(edge[-1]) - edge[text]) * size, edge


class LicenseScanner:
    def __init__(self, templates: dict[str, str]):
        self.names, self.sets, self.by_block = sorted(templates), [], {}
        for t, name in enumerate(self.names):
            own = np.unique(shingles(*utf8(pa.array([templates[name]])))[0])
            self.sets.append(own)
            size = 1 << int(np.ceil(np.log2(max(1, len(own)))))
            self.by_block.setdefault(size, []).append((t, [v.min() for v in keyed(own)]))

    def __call__(self, column: pa.Array) -> list[list[tuple[int, float, int]]]:
        """Per text: (template, share contained, word where the notice begins)."""
        data, offsets = utf8(column)
        out = []
        for i, j in blocks(offsets):
            hashes, first = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            found: list[dict[int, tuple[float, int]]] = [{} for _ in range(j - i)]
            for t, text, a, b in self._retrieved(hashes, first) if len(hashes) else ():
                here = np.isin(hashes[a:b], self.sets[t])
                share = len(np.unique(hashes[a:b][here])) / len(self.sets[t])
                if share >= CONTAINED and share > found[text].get(t, (0.0,))[0]:
                    found[text][t] = (share, int(a - first[text] + here.argmax()))
            out += [[(t, share, at) for t, (share, at) in sorted(one.items())] for one in found]
        return out

    def _retrieved(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(template, text, begin and end of a window that shares a key with it).
        The minima of longer blocks come from those of shorter ones."""
        levels, edge, at = [], first, 1
        for size in sorted(self.by_block):
            begin, edge = groups(edge, size // at)
            after = np.arange(1, len(begin) + 1)
            after[edge[1:][np.diff(edge) > 0] - 1] -= 1
            levels.append((size, begin, edge, after))
            at = size
        hits = {t: np.zeros(len(begin), bool) for size, begin, _, _ in levels for t, _ in self.by_block[size]}
        for k, low in enumerate(keyed(hashes)):
            for size, begin, _, after in levels:
                if len(begin) < len(low):
                    low = np.minimum.reduceat(low, begin)
                window = np.minimum(low, low[after])
                for t, keys in self.by_block[size]:
                    hits[t] |= window == keys[k]
        for size, _, edge, _ in levels:
            for t, _ in self.by_block[size]:
                for block in np.flatnonzero(hits[t]):
                    text = int(np.searchsorted(edge, block, "right")) - 1
                    a = first[text] + (block - edge[text]) * size
                    yield t, text, a, min(a + 2 * size, first[text + 1])


@lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(dict(templates))


NOTICES = "doc_id long, notices array<struct<license: string, contained: double, at_word: int>>"


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id and the notices that its text holds."""
    given = tuple(sorted((templates or TEMPLATES).items()))
    kind = pa.list_(pa.struct([("license", pa.string()), ("contained", pa.float64()), ("at_word", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(given)
        for batch in batches:
            rows = [[{"license": scanner.names[t], "contained": share, "at_word": at} for t, share, at in one]
                    for one in scanner(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, NOTICES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    found = find_licenses(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("notices").alias("n_notices"),
                        F.transform("notices", lambda x: x["license"]).alias("licenses"), "notices")
