"""Document quality from supervised subword embeddings.

Every word, pair of neighbouring words and run of characters of a text is
hashed to a row of a learned embedding table; the rows are averaged over the
document and a softmax layer turns the mean into class probabilities.  The
table and the layer are trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  Scoring reads every document in full.

A word pair is hashed by the difference of its two word hashes, so all pairs
of one repeated word share a row and mechanical repetition can be learned.

Null and empty texts have no features and get the score of the layer's bias
alone.  Without labelled rows every score is 0.5, with labels of one class
only it leans to that class.  Repeated rows are scored one by one, and other
columns, whatever their names, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.textarrays import RangeHasher, blocks, mix, utf8, words
from quarry.session import table

BUCKETS = 1 << 18


def subword_rows(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS,
                 grams: tuple[int, ...] = (2, 4)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of a block of texts: (table row of each feature,
    first feature of each text).  Kinds are words, word pairs and character
    runs of the lengths `grams`; a run never crosses from text to text."""
    at = RangeHasher(data)
    starts, ends, first = words(data, offsets)
    w = at(starts, ends)
    yield (w % np.uint64(buckets)).astype(np.int32), first
    if len(w) > 1:
        inside = np.ones(len(w) - 1, bool)
        cut = first[1:-1]
        inside[cut[(cut > 0) & (cut < len(w))] - 1] = False
        pairs = mix(w[1:] - w[:-1] + np.uint64(7))[inside]
        kept = np.concatenate([[0], np.cumsum(inside)])
        yield (pairs % np.uint64(buckets)).astype(np.int32), kept[np.minimum(first, len(w) - 1)]
    for n in grams:
        begin = np.arange(max(0, len(data) - n + 1))
        text = np.searchsorted(offsets, begin, "right")
        begin = begin[begin + n <= offsets[np.minimum(text, len(offsets) - 1)]]
        yield (at(begin, begin + n) % np.uint64(buckets)).astype(np.int32), np.searchsorted(begin, offsets)


@dataclass
class QualityModel:
    """Log-odds that each table row adds to the mean, and the bias.  Since the
    layer is linear in the mean vector, scoring needs only this projection of
    the embedding table."""

    row_logit: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        data, offsets = utf8(column)
        logits = np.full(len(offsets) - 1, self.bias)
        for i, j in blocks(offsets):
            total, count = np.zeros(j - i), np.zeros(j - i)
            for rows, first in subword_rows(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], len(self.row_logit)):
                sums = np.concatenate([[0.0], np.cumsum(self.row_logit[rows], dtype=np.float64)])
                total += sums[first[1:]] - sums[first[:-1]]
                count += first[1:] - first[:-1]
            logits[i:j] += total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def bag(column: pa.Array, buckets: int = BUCKETS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text: its distinct table rows and the share of its features on each."""
    data, offsets = utf8(column)
    out = []
    for k in range(len(offsets) - 1):
        own = [r for r, _ in subword_rows(data[offsets[k]:offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]), buckets)]
        rows, n = np.unique(np.concatenate(own), return_counts=True)
        out.append((rows, (n / max(1, n.sum())).astype(np.float32)))
    return out


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 8, epochs: int = 6,
          rate: float = 0.1, seed: int = 1, buckets: int = BUCKETS) -> QualityModel:
    """Stochastic gradient descent on the cross entropy of a softmax over the
    mean embedding; classes weigh the same, whatever their sizes."""
    labels = np.asarray(labels, np.int64)
    if not len(labels):
        return QualityModel(np.zeros(buckets, np.float32), 0.0)
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / dim, 1 / dim, (buckets, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for k in rng.permutation(len(labels)):
            rows, share = bags[k]
            step = rate * (1 - done / steps) * weight[labels[k]]
            done += 1
            vectors = embedding[rows]
            mean = share @ vectors
            z = mean @ layer + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[k]] -= 1
            back = layer @ p
            layer -= step * np.outer(mean, p)
            bias -= step * p
            # A feature's share is small, so its row moves by a step scaled up to the bag.
            embedding[rows] = vectors - step * np.minimum(share * len(rows), 20)[:, None] * back
    gap = layer[:, 1] - layer[:, 0]
    return QualityModel((embedding @ gap).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 3000) -> QualityModel:
    """Train on the documents of at most `max_rows` labelled ids, picked by the
    hash of the id, so any cluster picks the same ones.  Null labels are
    skipped.  Documents reach the driver as bags of hashed features, whose
    size is bounded by the embedding table, however long a text is."""
    picked = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
                    .select("doc_id", F.col(label).cast("int").alias("_label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_rows))
    texts = docs.select("doc_id", F.col("text").alias("_text")).join(F.broadcast(picked), "doc_id")
    # An id that many rows share can't make the sample larger.
    texts = texts.orderBy(F.xxhash64("doc_id", "_text", "_label")).limit(2 * max_rows)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bag(batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_label"), pa.array([r.tobytes() for r, _ in found], pa.binary()),
                 pa.array([s.tobytes() for _, s in found], pa.binary())], ["doc_id", "label", "rows", "share"])

    got = texts.mapInArrow(bags, "doc_id long, label int, rows binary, share binary").toArrow()
    got = got.sort_by([("doc_id", "ascending"), ("label", "ascending")]).to_pydict()
    return train([(np.frombuffer(r, np.int32), np.frombuffer(s, np.float32)) for r, s in zip(got["rows"], got["share"])],
                 np.array(got["label"], np.int64))


def score(spark: SparkSession, model: QualityModel, text: str | Column = "text") -> Column:
    """Probability that a text is of good quality, as a column.  The model
    (one number per table row) reaches the executors as a broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def probability(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column))

    return probability(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by the checksum of its id is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained_on(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """The model learned from the labels that are not held out."""
    return fit(docs, table(spark, data_dir, "labels").filter(~is_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: the chance that it is marked good,
    with held-out rows flagged so that accuracy can be measured on them."""
    docs = table(spark, data_dir, "documents")
    model = trained_on(spark, docs, data_dir)
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality model accepts, all columns unchanged."""
    model = trained_on(spark, table(spark, data_dir, "documents"), data_dir)
    return docs.filter(score(spark, model) >= 0.5)
