"""SentencePiece encoding and decoding in a single pass over the text.

An Aho-Corasick automaton over all pieces reads a word once.  At each position
its output links name every piece that ends there.  The model files hold merge
ranks, not probabilities, so adding scores up would give other pieces than the
model means.  What decides is whether a piece can follow the best encoding of
the text in front of it: merging never joins or moves their border.  Exactly
one piece passes, and a position's best encoding ends with it.  A character that
no piece covers becomes its UTF-8 bytes, one byte piece each.

Spaces are written as `\u2581`, with one more in front of the text, as the
model file asks.  No piece holds `\u2581` behind another character, so words
can be encoded by themselves.  Decoding returns the exact text.  Null counts as
empty, and an empty text has no ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.wordtable import WordTable
from quarry.session import table

SPACE = "\u2581"


class PieceCodec(WordTable):
    """Encoder and decoder for the pieces of a SentencePiece model file."""

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes, self._texts, self._rank, automaton = {}, [], {}, ahocorasick.Automaton()
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._texts.append(bytes([int(piece[1:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self._texts.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError("pieces with a space inside cannot be encoded word by word")
                automaton.add_word(piece, (piece, i))
                self._rank[piece] = pieces.get_score(i)
                self._texts.append(piece.replace(SPACE, " ").encode())
        automaton.make_automaton()
        self._automaton, self._stays = automaton, {}

    def _merged(self, text: str) -> list[str]:
        """Pieces after joining neighbours as long as that makes a piece, the
        best rank first and of equal ones the leftmost."""
        parts = list(text)
        while True:
            ranks = [(-self._rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._rank]
            if not ranks:
                return parts
            k = min(ranks)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging the text of both leaves these two pieces."""
        if (before, piece) not in self._stays:
            if len(self._stays) > 1_000_000:
                self._stays.clear()
            self._stays[before, piece] = self._merged(before + piece) == [p for p in (before, piece) if p]
        return self._stays[before, piece]

    def best(self, text: str) -> list[int]:
        """Ids of the pieces that the model's merges lead to."""
        # The last piece of the encoding up to each position, and its id.
        last: list[tuple[str, int | None]] = [("", None)] * (len(text) + 1)
        for end, (piece, i) in self._automaton.iter(text):
            if last[end + 1][1] is None and self.follows(last[end + 1 - len(piece)][0], piece):
                last[end + 1] = piece, i
        ids, at = [], len(text)
        while at:
            piece, i = last[at]
            ids += [i] if i is not None else [self._bytes[b] for b in reversed(text[at - 1].encode())]
            at -= len(piece) or 1
        return ids[::-1]

    def encode_words(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.best(w.decode().replace(" ", SPACE)) for w in found]
        return np.array([i for one in ids for i in one], "<u4"), np.array([len(one) for one in ids], np.int64)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; the leading space is added here."""
        return self(pa.array([" " + t if t else "" for t in column.to_pylist()], pa.large_string()))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self._texts[i] for i in ids.tolist()]).decode()[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def piece_ids(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and the piece ids of its text.  `model` is the path of a
    SentencePiece model file; executors get its content, not the path."""
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(_codec(content.value).encode(batch.column("text")))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, "<u4"), *ids]).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def piece_texts(ids: DataFrame, model: str) -> DataFrame:
    """doc_id and the text that its piece ids stand for."""
    with open(model, "rb") as f:
        content = ids.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_codec(content.value).decode(np.asarray(x, np.int64)) if x else "" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece count of every document, checksum of its ids, and length and
    checksum of the text that decoding gives back."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = _codec(content.value)
            rows = [(len(x), zlib.crc32(x.tobytes()), codec.decode(x)) for x in codec.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([len(r[2]) for r in rows], pa.int64()), pa.array([zlib.crc32(r[2].encode()) for r in rows], pa.int64())],
                ["doc_id", "n_pieces", "ids_crc32", "n_chars", "text_crc32"])

    docs = table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(digest, "doc_id long, n_pieces long, ids_crc32 long, n_chars long, text_crc32 long")
