"""Packing tokenised documents into training sequences by vector best fit.

A document becomes its token ids and a separator.  Only a document longer than
a sequence is cut: into full pieces, of which the first may be shorter.  Every
piece takes part of three capacities of a sequence: tokens, number of
documents, and attention cost (the square of its length).  Pieces are placed
from large to small, each into the open sequence where it fits under every
constraint and leaves the least weighted residual (`norm`) or has the largest
weighted dot product of demand and residual (`dot`).

Pieces are dealt by hash into groups of about `GROUP` bytes of text and packed
group by group, so the work spreads evenly and memory stays bounded whatever
the source, id or size of a document.  Each group has the length mix of the
whole corpus and ends with a sequence or two that are not full, which costs
about one sequence in a thousand.

Null and empty texts are a single separator token.  Repeated rows are packed
as they come; extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.wordtable import WordTable
from quarry.session import table

SEQUENCE = 2048
SEPARATOR = 0
# More documents than this in one sequence would make it a heap of fragments.
DOCUMENTS = 64
GROUP = 16 << 20
# Documents whose token ids a task holds at a time.
SLICE = 1024

# Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file whose ids follow the order
    of its merges.  The file writes each byte as one printable character:
    printable bytes as themselves, the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    spec = json.loads(tokenizer_json)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


class TextEncoder(WordTable):
    """Token ids of texts.

    A token never spans the border in front of a single space between two
    words, so words with their space are encoded by themselves, new ones
    together in one call.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self._opens_word[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), "<u4")

    def encode_words(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        spaced = np.array([w[:1] == b" " and w[1:2] != b" " for w in found])
        ids = self.encode(b"".join(w for w, s in zip(found, spaced) if s).decode())
        # A token that opens with a space begins the next word.
        cuts = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        first = [self.encode(w.decode()) for w, s in zip(found, spaced) if not s]
        n, order = np.empty(len(found), np.int64), np.argsort(~spaced, kind="stable")
        n[order] = np.concatenate([np.diff(cuts), [len(x) for x in first]])
        ids, at = np.concatenate([ids, *first]), np.empty(len(found), np.int64)
        at[order] = np.cumsum(n[order]) - n[order]
        ahead = np.cumsum(n) - n
        return ids[np.repeat(at - ahead, n) + np.arange(n.sum())], n

    def whole(self, text: str) -> np.ndarray | None:
        return self.encode(text) if joins_spaces(text) else None


# White space other than the space and the line feed.
RARE_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def joins_spaces(text: str) -> bool:
    """Whether a space touches other white space or an end of the text, where
    a token can hold more than the one space in front of a word."""
    return (text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text
            or RARE_SPACE.search(text) is not None)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(byte_ranks(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer: str, with_ids: bool = False, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most `sequence` tokens: doc_id, piece, start, length,
    ids_crc32 and, on demand, the token ids.  `tokenizer` is the path of a
    byte-level BPE vocabulary file; executors get its content, not the path."""
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary.value)
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            rows, ids = [], []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                all_ids = body.tobytes() + end
                n, start = len(all_ids) // 4, 0
                stop = n % sequence or sequence
                for piece in range(-(-n // sequence)):
                    part = all_ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part)))
                    ids.append(part if with_ids else None)
                    start, stop = stop, stop + sequence
            cols = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                   (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                flat = np.frombuffer(b"".join(ids), np.int32)
                cols.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(cols, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, PIECES + (", ids array<int>" if with_ids else ""))


def best_fit(demand: np.ndarray, capacity: np.ndarray, weight: np.ndarray, rule: str = "norm") -> np.ndarray:
    """Bin number of each item; `demand` is (items, dimensions) in descending
    order of size.  Items larger than the capacity are an error."""
    if (demand > capacity).any():
        raise ValueError("an item exceeds the capacity of an empty bin")
    bins, n_open, n_bins = np.empty(len(demand), np.int64), 0, 0
    share = demand / capacity
    smallest = np.minimum.accumulate(share[::-1])[::-1] if len(share) else share
    room, name = np.empty((1024, demand.shape[1])), np.empty(1024, np.int64)
    for k, item in enumerate(share):
        left = room[:n_open] - item
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            score = (left[fits] ** 2) @ weight if rule == "norm" else -((room[fits] * item) @ weight)
            at = fits[score.argmin()]
            room[at] -= item
        else:
            if n_open == len(room):
                room, name = np.concatenate([room, np.empty_like(room)]), np.concatenate([name, np.empty_like(name)])
            at, n_open = n_open, n_open + 1
            room[at], name[at], n_bins = 1 - item, n_bins, n_bins + 1
        bins[k] = name[at]
        if k + 1 < len(share) and (room[at] < smallest[k + 1] - 1e-12).any():
            n_open -= 1
            room[at], name[at] = room[n_open], name[n_open]
    return bins


def pack(pieces: DataFrame, groups: int, sequence: int = SEQUENCE, documents: int = DOCUMENTS,
         attention: int = SEQUENCE ** 2, weight: tuple[float, float, float] = (1.0, 0.1, 0.1), rule: str = "norm") -> DataFrame:
    """The pieces with the sequence that each is in (`sequence_id`) and its
    place there (`offset`).  The default attention limit is the cost of one
    full-length document; through its weight, and that of the document limit,
    long and short pieces mix in a sequence."""
    capacity, weights = np.array([sequence, documents, attention], float), np.array(weight)

    def fill(group: pa.Table) -> pa.Table:
        # Only the order is computed: sorting the table would copy all token ids.
        large_first = pc.sort_indices(group.select(["length", "doc_id", "piece"]), sort_keys=[
            ("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]).to_numpy()
        size = group["length"].to_numpy().astype(float)
        demand = np.stack([size, np.ones_like(size), size ** 2], axis=1)[large_first]
        found = np.empty(len(size), np.int64)
        found[large_first] = best_fit(demand, capacity, weights, rule)
        order = np.argsort(found, kind="stable")
        before = np.cumsum(size[order]) - size[order]
        first = np.concatenate([[True], found[order][1:] != found[order][:-1]])
        offset = np.empty(len(size), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        ids = found + (group["_group"][0].as_py() << 32)
        return group.drop_columns(["_group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Documents as pieces placed in training sequences.  The vocabulary file
    defaults to `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return pack(token_pieces(docs, tokenizer, with_ids), groups=max(1, round(size / GROUP)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
