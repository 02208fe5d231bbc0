"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Each word shingle is hashed once.  The top bits of a hash choose one of 128
bins and the smallest hash of a bin represents it.  An empty bin copies a bin
that is not empty, found by densification: bins are tried in a pseudo-random
order that depends only on the empty bin.  The lowest 8 bits of each bin are
packed into 256 hexadecimal characters.  Two fingerprints agree by chance in
1 of 256 bins, which the likeness corrects for.

Equal texts have equal fingerprints.  A text of fewer than five words is one
shingle.  Null and empty texts have the empty fingerprint, which is like
another empty one (1.0) and unlike all others (0.0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import table

WORDS = 5
BIN_BITS, BINS = 7, 128
LOW_BITS = 8
TRIES = 12
BLOCK_ROWS = 1024
BORDERS = 1024
MOST_BLOCKS = 1 << 20


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """One 64-bit hash for each run of five words, in ascending order."""
    def runs(w: Column) -> Column:
        last = F.size(w) - WORDS
        return (F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)])))
                 .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "), F.size(w))))
                 .otherwise(F.array().cast("array<bigint>")))
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.sort_array(bind(words, runs))


def bin_of(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")


def signature(text: Column) -> Column:
    """Lowest bits of the 128 bins as an array, empty for a text without words."""
    def minima(h: Column) -> Column:
        # Hashes are sorted, so the first one of each bin is its smallest.
        return F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))

    def dense(low: Column) -> Column:
        at = F.map_from_entries(F.transform(low, lambda x: F.struct(bin_of(x), x)))
        bins = F.sequence(F.lit(0), F.lit(BINS - 1))

        def fill(own: Column) -> Column:
            def borrowed(j: Column) -> Column:
                tries = [F.get(own, F.pmod(F.xxhash64(j, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)]
                # Few bins are filled if all tries fail: take the one that comes first in the order of `j`.
                rest = F.array_min(F.transform(low, lambda x: F.struct(F.xxhash64(j, bin_of(x)).alias("rank"), x.alias("h"))))["h"]
                return F.coalesce(*tries, rest)
            return F.transform(own, lambda v, j: F.coalesce(v, borrowed(j)).bitwiseAND(F.lit((1 << LOW_BITS) - 1)).cast("smallint"))

        filled = bind(bind(at, lambda m: F.transform(bins, lambda j: F.try_element_at(m, j))), fill)
        return F.when(F.size(low) > 0, filled).otherwise(F.array().cast("array<smallint>"))

    return bind(bind(shingle_hashes(text), minima), dense)


def packed(sig: Column) -> Column:
    """The signature as text: two hexadecimal digits for each bin."""
    return F.array_join(F.transform(sig, lambda v: F.lpad(F.hex(v), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two signatures."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0)))
    chance = 1 / (1 << LOW_BITS)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
             .otherwise(F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))))


def block_of(docs: DataFrame) -> Column:
    """Number of the block that a doc_id falls into, ascending with the id.

    Borders are quantiles of the ids, so blocks are about equal however the ids
    are spread.  For more than `BORDERS` blocks, the ids between two borders are cut
    once more, into ranges of equal width; at worst all of them share a block,
    one in `BORDERS` of all rows.  There are about `MOST_BLOCKS` at most, so
    that a row for each can be broadcast; beyond that blocks grow.
    """
    n_blocks = min(max(1, docs.count() // BLOCK_ROWS), MOST_BLOCKS)
    borders = min(n_blocks, BORDERS)
    doc_id = F.col("doc_id").cast("long")
    shares = [k / borders for k in range(borders + 1)]
    at = docs.select(F.percentile_approx(doc_id, shares, 10 * BORDERS).alias("at")).first().at or [0, 0]
    edges = F.array(*[F.lit(x).cast("long") for x in at])
    # Binary search for the last border that is not above the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(BORDERS.bit_length()))])
    low = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(edges, i + step) <= doc_id, i + step).otherwise(i))
    parts = -(-n_blocks // borders)
    if parts == 1:
        return low.cast("long")

    def within(i: Column) -> Column:
        start = F.get(edges, i).cast("double")
        width = F.greatest(F.coalesce(F.get(edges, i + 1), F.get(edges, i)).cast("double") - start, F.lit(1.0))
        part = F.floor((doc_id.cast("double") - start) / width * parts)
        return i.cast("long") * parts + F.least(F.greatest(F.coalesce(part, F.lit(0)), F.lit(0)), F.lit(parts - 1))
    return bind(low, within)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """(doc_id, text, block, echo) and the window that puts each document
    before its successor in ascending doc_id; the last one's is the first.

    Ids are cut into blocks of about `BLOCK_ROWS`.  The first document of a
    block is also sent, as an echo, to the end of the block before, so every
    block finds all successors by itself.  Null ids come first.
    """
    block = block_of(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), block.alias("own"))
    # One row per block: its first id, and the filled block before it.
    order = Window.orderBy("own")
    heads = docs.select("doc_id", block.alias("own")).groupBy("own").agg(
        F.when(F.count("doc_id") == F.count(F.lit(1)), F.min("doc_id")).alias("head"))
    last = heads.agg(F.max("own")).first()[0]
    heads = F.broadcast(heads.select("own", "head", F.coalesce(F.lag("own").over(order), F.lit(last).cast("long")).alias("before")))
    here = F.struct(F.col("own").alias("block"), F.lit(False).alias("echo"))
    there = F.struct(F.col("before").alias("block"), F.lit(True).alias("echo"))
    dealt = rows.join(heads, "own").select("doc_id", "text", F.inline(
        F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(here, there)).otherwise(F.array(here))))
    return dealt, Window.partitionBy("block").orderBy("echo", "doc_id")


def with_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside that of an edited text (its last
    quarter replaced by the start of the next document) and that of the next
    document."""
    rows, order = with_next(docs)
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.lead("text").over(order), F.lit(1), quarter))
    rows = rows.select("doc_id", "block", "echo", n.cast("long").alias("n_chars"), edited.alias("edited"), signature(F.col("text")).alias("sig"))
    rows = rows.withColumn("next_sig", F.lead("sig").over(order)).filter(~F.col("echo"))
    rows = rows.withColumn("edited_sig", signature(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       packed(F.col("sig")).alias("fingerprint"), packed(F.col("edited_sig")).alias("edited_fingerprint"),
                       likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
                       likeness(F.col("sig"), F.col("next_sig")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return with_edits(table(spark, data_dir, "documents"))
