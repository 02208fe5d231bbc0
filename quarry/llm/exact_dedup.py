"""Exact duplicates: compressed radix tries find the owner of every text.

Texts are partitioned by length and content hash, so equal ones meet, and each
partition is sorted.  Its full byte strings go into one Patricia trie, where
common starts are stored once and two texts are equal only if every byte is.
The terminal node of a text keeps the smallest identifier and the number of
rows.  Sorted input never comes back to a subtree that it has passed, so when
the trie outgrows its budget these subtrees are handed on and leave memory.

Before the shuffle every scan task inserts its own rows into tries and sends
each distinct text once per block.  A text that a third of all rows share
therefore costs one row per block, not one per copy.

A null text counts as empty.  Rows with a null id count towards their group
but never own it, unless no row of the group has an id: then keep_id is null
and no row is kept.  Repeated rows (same id, same text) are all marked kept;
`drop_copies` leaves one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textarrays import blocks
from quarry.session import table


class Node:
    """One edge of a trie and what hangs below it.  `rows` is over zero where
    a text ends."""

    __slots__ = ("label", "below", "owner", "rows", "digest")

    def __init__(self, label: bytes):
        self.label, self.below = label, {}
        self.owner, self.rows, self.digest = None, 0, None


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common start, found by halving: comparing slices is fast."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low


class RadixTrie:
    """Compressed trie over byte strings with the smallest owner per string."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, owner: int | None, rows: int, digest: str) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at
                node, at = child, len(text)
                break
            rest = text[at:at + len(child.label)]
            same = len(rest) if rest == child.label else shared_prefix(rest, child.label)
            if same < len(child.label):
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + same
        node.rows += rows
        node.digest = digest
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def terminals(self, top: Node | None = None) -> Iterator[Node]:
        stack = [top or self.root]
        while stack:
            node = stack.pop()
            if node.rows:
                yield node
            stack.extend(node.below.values())

    def settled(self) -> Iterator[Node]:
        """Terminals of the subtrees that sorted input has passed, which leave
        the trie: at each node of the latest path all children but the last."""
        node = self.root
        while node.below:
            last = max(node.below)
            for first in [b for b in node.below if b != last]:
                yield from self.terminals(node.below.pop(first))
            node = node.below[last]
        self.size = 0


KEYED = "content_hash long, content binary, digest string, owner long, rows long"
# Bytes of text that a trie holds before it hands subtrees on.
BUDGET = 16 << 20


def _inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a block, with its smallest id."""
    for batch in batches:
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("content")).to_numpy(), dtype=np.int64)])
        for i, j in blocks(ends, BUDGET // 4):
            part, trie, first = batch.slice(i, j - i), RadixTrie(), {}
            for k, (content, owner, rows, digest) in enumerate(zip(*[part.column(c).to_pylist() for c in ("content", "owner", "rows", "digest")])):
                trie.insert(content, owner, rows, digest)
                first.setdefault(digest, k)
            found = list(trie.terminals())
            sent = part.select(["content_hash", "content", "digest"]).take(pa.array([first[n.digest] for n in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array([n.owner for n in found], pa.int64()),
                                              pa.array([n.rows for n in found], pa.int64())], [*sent.schema.names, "owner", "rows"])


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner and size of every text of a partition sorted by content."""
    def out(nodes: Iterator[Node]) -> pa.RecordBatch:
        rows = [(n.digest, n.owner, n.rows) for n in nodes]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))],
                                          ["digest", "keep_id", "group_size"])

    trie = RadixTrie()
    for batch in batches:
        for content, owner, rows, digest in zip(*[batch.column(c) for c in ("content", "owner", "rows", "digest")]):
            trie.insert(content.as_py(), owner.as_py(), rows.as_py(), digest.as_py())
            if trie.size > BUDGET:
                yield out(trie.settled())
    yield out(trie.terminals())


def one_space(text: str | Column = "text") -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def owners(docs: DataFrame, content: Column) -> DataFrame:
    """One row per distinct content: digest (SHA-256), keep_id, group_size."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("owner"), content.cast("binary").alias("content")).select(
        F.xxhash64(F.octet_length("content"), "content").alias("content_hash"), "content",
        F.sha2("content", 256).alias("digest"), "owner", F.lit(1).cast("long").alias("rows"))
    return (keyed.mapInArrow(_inserted, KEYED)
                 .repartition("content_hash").sortWithinPartitions("content")
                 .mapInArrow(_owned, "digest string, keep_id long, group_size long"))


def mark_copies(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id (smallest id among equal texts),
    group_size, kept, text_sha256.  Documents meet their owner by digest; the
    join moves no text, and Spark splits the partition of a hot digest."""
    content = one_space() if content is None else content
    found = owners(docs, content).withColumnRenamed("digest", "text_sha256")
    rows = docs.select("doc_id", F.sha2(content.cast("binary"), 256).alias("text_sha256"))
    return rows.join(found, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """One document of each text, all columns unchanged: the row with the
    smallest id, or any row if none has an id.

    Owners are found first.  Rows then meet them by text and id, so the copies
    of a frequent text are spread over all tasks."""
    content = one_space() if content is None else content

    def named(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("long").cast("string"), F.lit("")).alias("_id")

    kept = owners(docs, content).select("digest", named("keep_id"))
    rows = docs.select(F.sha2(content.cast("binary"), 256).alias("digest"), named("doc_id"), F.struct("*").alias("row"))
    return rows.join(kept, ["digest", "_id"], "left_semi").dropDuplicates(["digest", "_id"]).select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, white space normalised."""
    return mark_copies(table(spark, data_dir, "documents"))
