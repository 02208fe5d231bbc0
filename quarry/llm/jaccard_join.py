"""Similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join works on tiles: documents of one size band
that also agree on one of `BANDS` min-wise keys.  Without such keys a tile
would hold a whole size band, and its pairs would grow with the square of the
corpus.  A pair at exactly 0.8 shares no key with a chance of
(1 - 0.8^6)^50 = 3e-7, and a closer pair with less.

Within tiles, hashed bitmaps bound the overlap of a pair from above: a bit set
only on one side stands for at least one shingle that the other side lacks.
Pairs that pass are decided by intersecting their sorted shingle arrays.

Tiles never expand into rows of pairs.  Equal sets are one node from the start,
whatever the number of copies.  Then each tile links one of its nodes with the
others.  Tiles that still hold several components are cut into blocks of
`BLOCK` nodes; a task compares two blocks as matrices, skips pairs that are
connected already, and returns only the links that connect more.

Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer
than five words is one shingle; a text without words, or null, has none and
links with nothing.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.window import Window

from quarry.llm.graph import components
from quarry.llm.textarrays import LOWER, RangeHasher, blocks, mix, utf8, words
from quarry.session import ensure_checkpoint_dir, table

WORDS = 5
PERCENT = 80
BANDS, ROWS = 50, 6
BITS = 2048
BLOCK = 1024
SIZE_STEP = 4.0

_rng = np.random.default_rng(5)
_PLACE = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_FACTOR = _rng.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_IN_KEY = _rng.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    data, offsets = utf8(column)
    for i, j in blocks(offsets):
        part = LOWER[data[offsets[i]:offsets[j]]]
        starts, ends, first = words(part, offsets[i:j + 1] - offsets[i])
        w = RangeHasher(part)(starts, ends)
        runs = np.zeros(max(0, len(w) - WORDS + 1), np.uint64)
        for p in range(WORDS):
            runs += w[p:p + len(runs)] * _PLACE[p]
        runs = mix(runs)
        for k in range(j - i):
            a, b = first[k], first[k + 1]
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            elif b > a:
                yield mix(np.array([np.sum(w[a:b] * _PLACE[:b - a]) + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """Hash of a shingle set: equal sets have equal ids."""
    return int(mix(np.array([np.sum(mix(shingles ^ np.uint64(BITS))) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[shingles & np.uint64(BITS - 1)] = True
    return np.packbits(bits).tobytes()


def tiles(shingles: np.ndarray) -> np.ndarray:
    """Tile ids of a set.  A set near the upper edge of its size band is also
    in the tiles of the band where its larger partners are."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    part = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(part), 1024):
        np.minimum(low, (part[i:i + 1024, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    keys = (low.reshape(BANDS, ROWS).astype(np.uint64) * _IN_KEY).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    n = len(shingles)
    bands = {int(np.log(size) / np.log(SIZE_STEP)) for size in (n, n * 100 // PERCENT)}
    return np.concatenate([mix(keys + np.uint64(b * 1_000_003)) for b in sorted(bands)]).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, node, bits, in_tiles, seen = [], [], [], [], set()
        for s in shingle_sets(batch.column("text")):
            size.append(len(s))
            node.append(set_id(s) if len(s) else None)
            fresh = len(s) > 0 and node[-1] not in seen
            seen.add(node[-1])
            # Copies within a batch are told apart from their first by having no tiles.
            bits.append(bitmap(s) if fresh else None)
            in_tiles.append(tiles(s) if fresh else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary()),
             pa.array(in_tiles, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bits", "tiles"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in found], pa.int64()),
                                          pa.array([s.tobytes() for s in found], pa.binary())], ["node", "shingles"])


def room(n: int, others: np.ndarray, bits: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Whether the bitmaps leave room for the overlap that a link needs,
    between one set and each of the others."""
    most = np.minimum(n - np.bitwise_count(bits & ~other_bits).sum(axis=1, dtype=np.int64),
                      others - np.bitwise_count(other_bits & ~bits).sum(axis=1, dtype=np.int64))
    return (100 + PERCENT) * most >= PERCENT * (n + others)


def linked(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Exact test of a sorted set against each of the others:
    100 * overlap >= 80 * size of the union."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    both = np.add.reduceat((one[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= PERCENT * (len(one) + sizes - both)


def _bits(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), BITS // 64)


def compare_blocks(rows: pa.Table) -> pa.Table:
    """New links between two blocks of a tile.  `side` says which block a row
    is in; a block compared with itself comes once, as side 0."""
    n, bits, side = rows["n_shingles"].to_numpy(), _bits(rows["bits"]), rows["side"].to_numpy()
    group = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    node = rows["node"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
    right = np.flatnonzero(side == 1)
    out = []
    for i in np.flatnonzero(side == 0):
        others = right if len(right) else np.arange(i + 1, len(n))
        others = others[group[others] != group[i]]
        others = others[room(n[i], n[others], bits[i], bits[others])]
        if len(others):
            for j in others[linked(sets[i], [sets[k] for k in others])]:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    out.append((node[i], node[j]))
    return pa.table({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})


@F.arrow_udf(BooleanType())
def do_link(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
    """The exact test, pair by pair."""
    return pa.array([bool(linked(np.frombuffer(a.as_buffer(), np.uint64), [np.frombuffer(b.as_buffer(), np.uint64)])[0])
                     for a, b in zip(sets_a, sets_b)], pa.bool_())


@F.arrow_udf(BooleanType())
def may_link(n_a: pa.Array, n_b: pa.Array, bits_a: pa.Array, bits_b: pa.Array) -> pa.Array:
    """The bitmap bound, pair by pair."""
    return pa.array(room(n_a.to_numpy(), n_b.to_numpy(), _bits(bits_a), _bits(bits_b)))


def _sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the wanted nodes.  The arrays are made again from
    the texts of these nodes, so those of all others are never moved."""
    ids = nodes.join(wanted, "node", "left_semi").select("doc_id").distinct()
    return (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text")
                .mapInArrow(_with_sets, "node long, shingles binary").dropDuplicates(["node"]))


def _heads(docs: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Links between the head of each tile and its other nodes."""
    pairs = (shared.filter("node <> head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b"))
                   .distinct())
    a, b = (nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    close = pairs.join(a, "a").join(b, "b").filter(may_link("n_a", "n_b", "bits_a", "bits_b")).select("a", "b").checkpoint()
    sets = _sets_of(docs, nodes, close.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return (close.join(sets.toDF("a", "sets_a"), "a").join(sets.toDF("b", "sets_b"), "b")
                 .filter(do_link("sets_a", "sets_b")).select("a", "b").checkpoint())


def _rest(docs: DataFrame, nodes: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Links between nodes that share a tile but no component yet."""
    apart = shared.join(found, "node", "left").select("tile", "node", F.coalesce("component", "node").alias("component"))
    # Tiles with the same nodes do the same work: one of them is enough, and
    # none is needed for two nodes, which the heads have settled.
    mixed = (apart.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
                                       F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
                  .filter("low < high and n > 2").groupBy("members").agg(F.min("tile").alias("tile")).select("tile"))
    order = Window.partitionBy("tile").orderBy("component", "n_shingles", "node")
    rows = (apart.join(mixed, "tile", "left_semi").join(nodes.select("node", "n_shingles"), "node")
                 .withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK)).checkpoint())
    edges = rows.groupBy("tile", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
                                              F.min("component").alias("low"), F.max("component").alias("high"))
    x, y = (edges.select("tile", *[F.col(c).alias(f"{c}_{k}") for c in ("block", "least", "most", "low", "high")]) for k in "xy")
    runs = (x.join(y, "tile").filter("block_x <= block_y and not (low_x = high_x and low_y = high_y and low_x = low_y)")
             .filter(f"100 * most_x >= {PERCENT} * least_y and 100 * most_y >= {PERCENT} * least_x")
             .select("tile", F.inline(F.expr("""if(block_x = block_y, array(struct(block_x as block, 0 as side, block_y as other)),
                 array(struct(block_x as block, 0 as side, block_y as other),
                       struct(block_y as block, 1 as side, block_y as other)))""")), F.col("block_x").alias("first")))
    full = nodes.select("node", "bits").join(_sets_of(docs, nodes, rows.select("node").distinct()), "node")
    return (rows.join(runs, ["tile", "block"]).join(full, "node").groupBy("tile", "first", "other")
                .applyInArrow(compare_blocks, "a long, b long").checkpoint())


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that its links reach, its own included)."""
    ensure_checkpoint_dir(docs.sparkSession)
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signed, "doc_id long, n_shingles long, node long, bits binary, tiles array<long>").checkpoint()
    nodes = signed.filter("tiles is not null").dropDuplicates(["node"])
    # Heads differ from tile to tile, so a node meets several of its group.
    order = Window.partitionBy("tile").orderBy(F.xxhash64("tile", "node"), "node")
    shared = (nodes.select("node", F.explode("tiles").alias("tile"))
                   .select("tile", "node", F.first("node").over(order).alias("head"), F.lead("node").over(order).alias("next"))
                   .filter("node <> head or next is not null").select("tile", "node", "head").checkpoint())
    links = _heads(docs, nodes, shared)
    found = components(links)
    more = _rest(docs, nodes, shared, found)
    if more.limit(1).count():
        # What is connected already needs one link per node from here on.
        found = components(found.filter("node <> component").toDF("a", "b").union(more))

    firsts = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = (found.join(firsts, "node").groupBy("component").agg(F.min("first_id").alias("low_id")))
    named = found.join(named, "component").select("node", "low_id")
    ids = firsts.join(named, "node", "left").select("node", F.coalesce("low_id", "first_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "node").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of an earlier one, all columns
    unchanged: of each component the smallest doc_id stays."""
    gone = (similar_documents(docs).groupBy("doc_id").agg(F.bool_and(F.col("component_id") != F.col("doc_id")).alias("copy"))
            .filter("copy").select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents over all documents."""
    return similar_documents(table(spark, data_dir, "documents"))
