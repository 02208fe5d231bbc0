"""Alignment of two tokenizers' tokens on the bytes that they share.

To move a model, or scores of its tokens, from one vocabulary to another one
needs to know which tokens cover the same text.  Every text is encoded by a
byte-level BPE vocabulary (A) and by a SentencePiece model (B).  Two token
occurrences are linked when their byte ranges overlap, and where both sides
end a token the text is cut into groups.

All documents of a block are merged in lockstep.  One state vector holds a
pointer into A and one into B for every document; each step emits the linked
pair under the pointers, emits a cut where both tokens end, and advances the
side that ends first.  Finished documents leave the vector.  A long document
runs as several lanes, each from its own A token on, so the number of steps
does not follow the longest text.

Links are then weighed by how often their pair of ids is linked in the whole
corpus.  Pairs with at least a `FREQUENT`th of all links can number `FREQUENT`
at most, whatever the corpus, and go to every task.  All other pairs are
joined, where none of them is a hot key.

Texts that are null or empty, or that a tokenizer doesn't give back exactly
(one that normalises its input), have no tokens: their figures are zero and
their groups ''.  Repeated rows each count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import SPLIT, byte_ranks
from quarry.llm.textarrays import blocks, utf8
from quarry.session import table, work_dir

FREQUENT = 1_000_000
LANE = 512
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ahead = np.cumsum(sizes) - sizes
    return np.repeat(starts - ahead, sizes) + np.arange(sizes.sum())


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self._at = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self._bytes[runs(self._at[ids], self.size[ids])]


class Aligner:
    """Both tokenizers, from the content of their files."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        ranks = byte_ranks(bpe_json)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.a = Vocabulary(tokens)
        self._bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:-1], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(names)])
        self._decimals, self._used = decimals(max(len(tokens), len(names)))

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For A and B: all ids one behind the other, and how many each text has."""
        sides = []
        for found in ([self._bpe.encode_ordinary(" " + t) for t in texts], self._pieces.encode(texts, num_threads=1)):
            n = np.array([len(x) for x in found], np.int64)
            sides.append((np.fromiter(chain.from_iterable(found), np.int64, n.sum()), n))
        return tuple(sides)

    def written(self, ids: np.ndarray, mark: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids in decimal, each with its mark behind it, and how many bytes each takes."""
        text, used = self._decimals[ids], self._used[ids]
        text[:, -1] = mark
        return text[used].tobytes(), used.sum(axis=1)

    def exact(self, vocabulary: Vocabulary, ids: np.ndarray, n: np.ndarray, data: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Which texts their tokens give back byte by byte."""
        ends = np.concatenate([[0], np.cumsum(vocabulary.size[ids])])[np.cumsum(n)]
        own = np.diff(ends, prepend=0)
        right = own == size
        got = vocabulary.text(ids)[np.repeat(right, own)]
        wrong = np.flatnonzero(got != data[np.repeat(right, size)])
        right[np.flatnonzero(right)[np.searchsorted(np.cumsum(size[right]), wrong, "right")]] = False
        return right


def lockstep(end_a: np.ndarray, end_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
             stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (A token, B token) in text order and the byte offsets of cuts.

    `end_a` and `end_b` are the tokens' ends on one byte axis that all
    documents share.  A lane starts at its first tokens and finishes when A
    reaches `stop`."""
    a, b = first_a, first_b
    links_a, links_b, cuts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        to_a, to_b = end_a[a], end_b[b]
        cuts.append(to_a[to_a == to_b])
        a, b = a + (to_a <= to_b), b + (to_b <= to_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    links_a, links_b = np.concatenate(links_a), np.concatenate(links_b)
    order = np.argsort(links_a, kind="stable")
    return links_a[order], links_b[order], np.sort(np.concatenate(cuts))


def decimals(top: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number below `top` in decimal, right-aligned with a free last
    place, and which places are in use."""
    width = len(str(top))
    digits = np.arange(top)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    text = np.zeros((top, width + 1), np.uint8)
    text[:, :-1] = digits % 10 + ord("0")
    used = np.ones(text.shape, bool)
    used[:, :width - 1] = digits[:, :-1] > 0
    return text, used


def align(aligner: Aligner, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
    """Figures, digest of the groups and linked id pairs of each text of a block."""
    raw = data.tobytes()
    texts = [raw[i:j].decode() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    (ids_a, n_a), (ids_b, n_b) = aligner.encode(texts)
    size = np.diff(offsets) + 1
    spaced = np.insert(data, offsets[:-1], 0x20)
    good = ((size > 1) & aligner.exact(aligner.a, ids_a, n_a, spaced, size) & aligner.exact(aligner.b, ids_b, n_b, spaced, size))
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
    n_a, n_b, size = n_a * good, n_b * good, size * good

    end_a, end_b = np.cumsum(aligner.a.size[ids_a]), np.cumsum(aligner.b.size[ids_b])
    lanes = -(-n_a // LANE)
    first = np.repeat(np.cumsum(n_a) - n_a, lanes) + LANE * runs(np.zeros(len(lanes), np.int64), lanes)
    stop = np.minimum(first + LANE, np.repeat(np.cumsum(n_a), lanes))
    begin = end_a[first] - aligner.a.size[ids_a[first]]
    links_a, links_b, cuts = lockstep(end_a, end_b, first, np.searchsorted(end_b, begin, "right"), stop)

    # Written order: the A tokens of a group, then its B tokens.
    upto_a, upto_b = np.searchsorted(end_a, cuts, "right"), np.searchsorted(end_b, cuts, "right")
    in_a, in_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    ids, mark = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[np.arange(len(ids_a)) + np.repeat(upto_b - in_b, in_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(upto_a, in_b)] = ids_b
    mark[upto_a + upto_b - in_b - 1], mark[upto_a + upto_b - 1] = ord("|"), ord(";")
    written, width = aligner.written(ids, mark)
    edges = np.concatenate([[0], np.cumsum(width)])[np.cumsum(n_a + n_b)]

    text_of = np.repeat(np.arange(len(n_a)), n_a)[links_a]
    n_links = np.bincount(text_of, minlength=len(n_a))
    n_groups = np.diff(np.searchsorted(cuts, np.cumsum(size), "right"), prepend=0)
    # Equal pairs of a text lie side by side after sorting.
    span = len(aligner.a.size) * len(aligner.b.size)
    keys = np.sort(text_of * span + ids_a[links_a] * len(aligner.b.size) + ids_b[links_b])
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    times, upto = np.diff(new, append=len(keys)).astype(np.int32), np.searchsorted(keys[new] // span, np.arange(len(n_a) + 1))
    pairs = keys[new] % span
    return [(n_a[k], n_b[k], n_groups[k], n_links[k],
             hashlib.sha256(written[edges[k - 1] if k else 0:edges[k] - 1]).hexdigest() if n_a[k] else "",
             pairs[upto[k]:upto[k + 1]], times[upto[k]:upto[k + 1]]) for k in range(len(n_a))]


@lru_cache(maxsize=2)
def _aligner(bpe_json: str, piece_model: bytes) -> Aligner:
    return Aligner(bpe_json, piece_model)


def _lists(values: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *values]))


def aligned_documents(docs: DataFrame, bpe: str, pieces: str) -> DataFrame:
    """Every document with its figures and linked id pairs (A id times the size
    of B's vocabulary, plus B id).  `bpe` and `pieces` are the paths of a
    byte-level BPE file and a SentencePiece model; executors get their content."""
    with open(bpe, encoding="utf-8") as f, open(pieces, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in blocks(offsets, 1 << 20):
                got = list(zip(*align(aligner, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[i:j], batch.column("doc_id")[i:j], *[pa.array(c, pa.int64()) for c in got[:4]],
                     pa.array(got[4], pa.string()), _lists(got[5], np.int64), _lists(got[6], np.int32)],
                    ["row", "doc_id", *FIGURES, "groups_sha256", "pairs", "times"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """(pair, count, best): how many links of the corpus hold the pair, and
    whether no other pair of the same B id has more."""
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % n_pieces))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds n_best and count_sum.  Both tables must be stored ones."""
    n_links = aligned.agg(F.sum("n_links")).first()[0] or 0
    often = counts.filter(F.col("count") * FREQUENT >= n_links).orderBy("pair").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast(
        tuple(np.append(often[c].to_numpy(), end) for c, end in (("pair", -1), ("count", 0), ("best", False))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = known.value
        for batch in batches:
            keys, times = batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(pair[:-1], keys)
            at[pair[at] != keys] = len(pair) - 1
            edges = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(times * v[at])])[edges]) for v in (best, count)]
            rare = at == len(pair) - 1
            ends = np.concatenate([[0], np.cumsum(rare)])[edges].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(s, pa.int64()) for s in sums], pa.ListArray.from_arrays(ends, keys[rare]),
                 pa.ListArray.from_arrays(ends, times[rare])], ["row", "n_best", "count_sum", "pairs", "times"])

    found = aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")
    rare = (found.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
                 .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                         (F.col("times") * F.col("count")).alias("count_sum")))
    weights = found.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(weights, "row").select("doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256")


def align_vocabularies(docs: DataFrame, bpe: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document with its aligned tokens' figures.  The vocabulary
    files default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in the
    folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    bpe = bpe or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    at = work_dir(spark, "alignment")
    aligned_documents(docs, bpe, pieces).write.parquet(f"{at}/documents")
    aligned = spark.read.parquet(f"{at}/documents")
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    pair_counts(aligned, n_pieces).write.parquet(f"{at}/pairs")
    return weigh_links(aligned, spark.read.parquet(f"{at}/pairs"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of all documents."""
    return align_vocabularies(table(spark, data_dir, "documents"))
