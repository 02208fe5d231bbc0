"""Shards of near-equal bytes that are neighbours in their metadata.

A k-d tree cuts the documents: each cell is split along its widest metadata
dimension at the weighted median of bytes, until there are as many leaves as
shards (or until leaves reach `target_bytes`).  Medians are found by
distributed histograms that narrow the interval around the median, so only
histograms and splits, bounded by the number of shards, reach the driver.

Dimensions are the length of a text and its share of characters beyond ASCII,
which parts languages and scripts.  Both follow from the text alone, and
documents with the same value are ordered by a hash of their text.  So equal
texts share a shard, whatever their other columns say.  Only a group of equal
texts that is larger than a whole shard is spread.  Null texts count as empty.
Repeated rows are placed one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ensure_checkpoint_dir, table

CELLS = 1024
OVERHEAD = 16
SLOT_ROWS = 100_000
DIMENSIONS = 2


@dataclass
class Cell:
    """A node of the tree: the shards it will hold and, once split, where."""

    first: int
    shards: int
    share_below: float = 0.5
    dimension: int = 0
    at: float = 0.0
    below: Cell | None = None
    above: Cell | None = None

    def column(self, value) -> Column:
        """`value(leaf)` of the leaf that a row falls into."""
        if self.below is None:
            return F.lit(value(self))
        return F.when(F.col(f"v{self.dimension}") < self.at, self.below.column(value)).otherwise(self.above.column(value))


def positions(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32 and the place v0, v1 in each dimension, from 0
    to 1.  Written once: later passes read only these few bytes per row."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    code = 1 - F.coalesce(F.try_divide(F.length("text").cast("double"), F.octet_length("text")), F.lit(1.0))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(raw) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_hash"), code.alias("code")).checkpoint()
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # There can't be more of these than shards.
    large = (rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > total / shards)
                 .select("text_hash", F.lit(True).alias("large")))
    rows = rows.join(F.broadcast(large), "text_hash", "left")
    tie = F.when(F.col("large"), F.xxhash64("text_hash", "doc_id")).otherwise(F.col("text_hash"))
    tie = F.shiftrightunsigned(tie, 12) / float(1 << 52)
    grid = 1 << 20
    return rows.select("doc_id", "size", "text_crc32", ((F.floor(F.col("code") * grid) + tie) / grid).alias("v0"),
                       ((F.floor(F.log2("size") / 40 * grid) + tie) / grid).alias("v1")).checkpoint()


def split(rows: DataFrame, cells: list[Cell], tolerance: float) -> None:
    """Splits every given cell at the weighted median of its widest dimension."""
    root = cells[0]
    number = {c.first: c for c in cells[1:]}
    placed = rows.withColumn("cell", root.column(lambda c: c.first))
    spread = placed.groupBy("cell").agg(F.sum("size").alias("bytes"), *[f(f"v{d}").alias(f"{n}{d}") for d in range(DIMENSIONS)
                                                                        for f, n in ((F.min, "low"), (F.max, "high"))]).collect()
    search, total = {}, {}
    for s in spread:
        if s.cell in number:
            c = number[s.cell]
            c.dimension = max(range(DIMENSIONS), key=lambda d: s[f"high{d}"] - s[f"low{d}"])
            low, high = s[f"low{c.dimension}"], s[f"high{c.dimension}"]
            search[s.cell] = [low, max(high - low, 1e-300) * (1 + 1e-9), s.bytes * (c.shards // 2) / c.shards]
            total[s.cell] = s.bytes
            c.at = low
    while search:
        def pick(f):
            return F.create_map(*[F.lit(x) for k, v in search.items() for x in (k, f(k, v))])[F.col("cell")]
        v = F.element_at(F.array(*[f"v{d}" for d in range(DIMENSIONS)]), pick(lambda k, _: number[k].dimension + 1))
        part = F.floor((v - pick(lambda _, s: float(s[0]))) / pick(lambda _, s: float(s[1])) * CELLS)
        bars = (placed.filter(F.col("cell").isin(list(search))).select("cell", "size", part.alias("part"))
                      .filter(F.col("part").between(0, CELLS - 1)).groupBy("cell", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
        for k, (low, width, want) in list(search.items()):
            done, step = 0, width / CELLS
            for bar in sorted((b for b in bars if b.cell == k), key=lambda b: b.part):
                if done + bar.bytes >= want:
                    break
                done += bar.bytes
            start = low + bar.part * step
            if bar.bytes <= tolerance or bar.rows == 1 or start + step / CELLS <= start:
                before = want - done < bar.bytes / 2
                number[k].at = start if before else start + step
                # A large group of equal texts can keep the cut from the median.
                off = done - want + (0 if before else bar.bytes)
                number[k].share_below = number[k].shards // 2 / number[k].shards + off / total[k]
                del search[k]
            else:
                search[k] = [start, step, want - done]


def kd_tree(rows: DataFrame, shards: int) -> Cell:
    """The tree whose leaves are the shards 0 to `shards` - 1."""
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    root = Cell(0, shards)
    level = [root]
    while wide := [c for c in level if c.shards > 1]:
        split(rows, [root, *wide], tolerance=0.001 * total / shards)
        for c in wide:
            lower = min(max(round(c.share_below * c.shards), 1), c.shards - 1)
            c.below, c.above = Cell(c.first, lower), Cell(c.first + lower, c.shards - lower)
        level = [x for c in wide for x in (c.below, c.above)]
    return root


def with_slots(rows: DataFrame, n: int, shards: int) -> DataFrame:
    """Numbers the rows of every shard from 0 without a gap.  A shard is
    numbered in parts, whose sizes give the offsets."""
    parts = max(1, n // (shards * SLOT_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["shard", "part"])
                .withColumn("slot", (F.col("place") + F.col("offset")).cast("long")).drop("part", "place", "offset"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and 16 for the record), checksum,
    shard and slot.  Without `shards`, leaves of about `target_bytes`."""
    ensure_checkpoint_dir(docs.sparkSession)
    if shards is None:
        total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD)).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    rows = positions(docs, shards)
    placed = rows.withColumn("shard", kd_tree(rows, shards).column(lambda c: c.first).cast("int"))
    return with_slots(placed, rows.count(), shards).drop(*[f"v{d}" for d in range(DIMENSIONS)])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in forty shards of near-equal bytes."""
    return shard_documents(table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
