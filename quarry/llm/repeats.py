"""Removal of long passages that occur more than once, to the byte.

Every string of `LENGTH` bytes (a window) that also starts anywhere else, in
another document or the same one, is removed from all places where it occurs.

A suffix array of the whole corpus can't be built on one machine, so suffixes
that may share a window are brought together first.  Each window has an anchor:
of all `GRAM`-byte strings in it the leftmost one with the smallest hash.  Equal
windows have equal anchors at the same place.  Neighbouring windows mostly share
their anchor, so a text falls into regions of some hundred windows.  A region
whose anchor occurs nowhere else is done.  Of the others every different one
sends its bytes, once, to the task of its anchor.

There the suffixes that start at the anchor are sorted, with the common prefix
of each two neighbours (an enhanced suffix array).  A stack scan visits the
intervals of suffixes that share a prefix, and within each interval tells the
suffixes apart by what precedes the anchor: those that agree far enough to both
sides hold the same windows.  So a repeat reaches all its occurrences, whatever
number of regions they are in.

An anchor with more than `CROWD` different regions, such as a boilerplate
sentence a little shorter than a window, would be too much for one task.  Its
windows are counted one by one instead, which needs no group in memory.

Null texts count as empty.  Repeated rows are occurrences of their own.
Texts shorter than a window keep everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import shared_prefix
from quarry.llm.textarrays import RangeHasher, blocks, mix, utf8
from quarry.session import table, work_dir

LENGTH = 400
GRAM = 96
CROWD = 10_000

POSITION = np.uint64(2**32 - 1)


def anchors(hasher: RangeHasher, n_bytes: int, length: int, gram: int) -> np.ndarray:
    """For each window of a block of bytes the position of its anchor."""
    at = np.arange(n_bytes - gram + 1)
    # The position in the lower half makes the leftmost of equal hashes the smallest.
    order, wide = (hasher(at, at + gram) & ~POSITION) | at.astype(np.uint64), length - gram + 1
    order = np.append(order, np.full(-len(order) % wide, ~np.uint64(0))).reshape(-1, wide)
    # A range of `wide` values is the end of one row and the start of the next.
    upto = np.minimum.accumulate(order, axis=1).ravel()
    onward = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n_bytes - length + 1
    return (np.minimum(onward[:windows], upto[wide - 1:wide - 1 + windows]) & POSITION).astype(np.int64)


def regions(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Regions of a block of texts: text, anchor hash, hash of the region,
    first window, number of windows, and anchor position, both within the block."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hasher, ends = RangeHasher(data), offsets[1:]
    anchor = anchors(hasher, len(data), length, gram)
    text = np.repeat(np.arange(len(ends)), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[text]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    n = np.diff(first, append=len(anchor))
    first, n = first[inside[first]], n[inside[first]]
    anchor = anchor[first]
    content = mix(hasher(first, first + n - 1 + length) ^ (anchor - first).astype(np.uint64))
    return text[first], hasher(anchor, anchor + gram), content, first, n, anchor


def _found_regions(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in blocks(offsets):
                text, key, content, first, n, anchor = regions(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length, gram)
                # A region that a text repeats is one row with all its places.
                order = np.lexsort((first, content, key, text))
                text, key, content, first, n, anchor = (x[order] for x in (text, key, content, first, n, anchor))
                new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (key[1:] != key[:-1]) | (content[1:] != content[:-1]))[:len(text)])
                begin = offsets[i:j][text] - offsets[i]
                places = pa.ListArray.from_arrays(np.append(new, len(text)).astype(np.int32), (first - begin).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest")[i:j].take(pa.array(text[new])), pa.array(key[new].view(np.int64)),
                     pa.array(content[new].view(np.int64)), pa.array(n[new].astype(np.int32)),
                     pa.array((anchor - first)[new].astype(np.int32)), places], ["digest", "key", "content", "n", "anchor", "places"])
    return find


def _cut_out(length: int):
    """The bytes of the wanted regions; equal texts come one behind the other
    and are cut once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for digest, text, wanted in zip(batch.column("digest"), batch.column("text"), batch.column("wanted")):
                if wanted.is_valid and digest != before:
                    raw = (text.as_py() or "").encode()
                    rows += [(w["key"], w["content"], w["times"], w["n"], w["anchor"], raw[w["place"]:w["place"] + w["n"] - 1 + length])
                             for w in wanted.as_py()]
                before = digest
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["key", "content", "times", "n", "anchor", "bytes"])
    return cut


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stack scan: (prefix length, first, last) of every interval of a sorted
    list of suffixes; `shared` has the common prefix of each with the next."""
    stack = [(0, 0)]
    for k, size in enumerate([*shared, -1]):
        begin = k
        while stack and stack[-1][0] > size:
            depth, begin = stack.pop()
            yield depth, begin, k
        if not stack or stack[-1][0] < size:
            stack.append((size, begin))


def repeated_windows(found: list[tuple[bytes, int, int, int]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For the different regions of one anchor (bytes, anchor position, number
    of windows, times) the ranges of windows that occur more than once."""
    out = [[(0, n - 1)] if times > 1 else [] for _, _, n, times in found]
    after = [raw[anchor:] for raw, anchor, _, _ in found]
    ahead = [raw[:anchor][::-1] for raw, anchor, _, _ in found]
    suffixes = sorted(range(len(found)), key=after.__getitem__)
    shared = [min(length, shared_prefix(after[i], after[j])) for i, j in zip(suffixes, suffixes[1:])]
    place = np.empty(len(found), np.int64)
    by_ahead = sorted(range(len(found)), key=ahead.__getitem__)
    place[by_ahead] = np.arange(len(found))
    for depth, first, last in intervals(shared):
        # Common bytes before the anchor decide which of them repeat a window.
        members = sorted(suffixes[first:last + 1], key=place.__getitem__)
        same = [shared_prefix(ahead[i], ahead[j]) for i, j in zip(members, members[1:])]
        for i, left, right in zip(members, [-1, *same], [*same, -1]):
            reach = max(left, right)
            if reach + depth >= length:
                out[i].append((found[i][1] - reach, found[i][1] - (length - depth)))
    return out


def _compared(length: int):
    """Repeated windows of every region, for rows sorted by anchor."""
    def settle(key: int, group: dict[int, list]) -> tuple[list, ...]:
        got = repeated_windows([tuple(v) for v in group.values()], length)
        return ([key] * sum(map(len, got)), [c for c, r in zip(group, got) for _ in r],
                [a for r in got for a, _ in r], [b for r in got for _, b in r])

    def batch_of(done: list[tuple[list, ...]]) -> pa.RecordBatch:
        cols = [[x for d in done for x in d[k]] for k in range(4)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                          ["key", "content", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, {}
        for batch in batches:
            done = []
            for now, content, times, n, anchor, raw in zip(*[batch.column(c).to_pylist() for c in ("key", "content", "times", "n", "anchor", "bytes")]):
                if now != key:
                    done.append(settle(key, group))
                    key, group = now, {}
                group[content] = [raw, anchor, n, times]
            yield batch_of(done)
        yield batch_of([settle(key, group)])
    return compare


def _single_windows(length: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                raw = np.frombuffer(batch.column("bytes")[k].as_py(), np.uint8)
                at = np.arange(batch.column("n")[k].as_py())
                same = [pa.repeat(batch.column(c)[k], len(at)) for c in ("key", "content", "times")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(at.astype(np.int32)), pa.array(RangeHasher(raw)(at, at + length).view(np.int64))],
                                                 ["key", "content", "times", "low", "window"])
    return spread


def _crowded(cut: DataFrame, length: int) -> DataFrame:
    """Repeated windows of regions whose anchor is in very many of them."""
    windows = cut.mapInArrow(_single_windows(length), "key long, content long, times long, low int, window long").dropDuplicates(
        ["key", "content", "low"])
    often = windows.groupBy("key", "window").agg(F.sum("times").alias("all_times")).filter("all_times > 1")
    return windows.join(often, ["key", "window"]).select("key", "content", "low", F.col("low").alias("high"))


def digest_of(text: Column) -> Column:
    """Half a SHA-256, by which equal texts know each other."""
    return F.substring(F.unhex(F.sha2(text.cast("binary"), 256)), 1, 16)


def _spans_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the spans of each text and cuts them out."""
    for batch in batches:
        spans, kept = [], []
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            raw, merged = (text.as_py() or "").encode(), []
            for span in sorted((w["low"], w["high"]) for w in wanted.as_py() or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(span[1], merged[-1][1]))
                else:
                    merged.append(span)
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *[b for _, b in merged]], [*[a for a, _ in merged], len(raw)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(k) for k in kept], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_kept", "spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, n_kept, the removed spans of bytes (start,
    end), and the bytes that stay.  A cut may go through a character."""
    spark, at = docs.sparkSession, work_dir(docs.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), digest_of(text).alias("digest"))
    texts.select("digest", "text").mapInArrow(
        _found_regions(length, gram), "digest binary, key long, content long, n int, anchor int, places array<int>").write.parquet(f"{at}/regions")
    found = spark.read.parquet(f"{at}/regions")

    different = found.groupBy("key", "content").agg(
        F.sum(F.size("places")).alias("times"), F.min(F.struct("digest", F.col("places")[0].alias("place"), "n", "anchor")).alias("sample"))
    per_key = different.groupBy("key").agg(F.sum("times").alias("in_all"), F.count(F.lit(1)).alias("n_regions")).filter("in_all > 1")
    different.join(per_key, "key").select("key", "content", "times", "sample.*", (F.col("n_regions") > crowd).alias("crowded")).write.parquet(
        f"{at}/shared")
    shared = spark.read.parquet(f"{at}/shared")

    def cut(of: DataFrame) -> DataFrame:
        # Both joins of the texts are outer ones, so that they share one shuffle.
        wanted = of.groupBy("digest").agg(F.collect_list(F.struct("key", "content", "times", "place", "n", "anchor")).alias("wanted"))
        return texts.join(wanted, "digest", "left").mapInArrow(
            _cut_out(length), "key long, content long, times long, n int, anchor int, bytes binary")

    repeated = cut(shared.filter("not crowded")).repartition("key").sortWithinPartitions("key").mapInArrow(
        _compared(length), "key long, content long, low int, high int")
    if shared.filter("crowded").limit(1).count():
        repeated = repeated.union(_crowded(cut(shared.filter("crowded")), length))
    spans = (found.join(repeated, ["key", "content"]).select("digest", F.explode("places").alias("place"), "low", "high")
                  .groupBy("digest").agg(F.collect_set(F.struct((F.col("place") + F.col("low")).alias("low"),
                                                                (F.col("place") + F.col("high") + length).alias("high"))).alias("wanted")))
    return texts.join(spans, "digest", "left").mapInArrow(
        _spans_removed, "doc_id long, n_kept long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose by removing repeated passages."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", (F.col("n_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
