"""How document filters interact, for every order in which they can run.

A filter chain removes a document at the first filter that it fails, so what a
filter removes depends on the filters before it.  The audit answers for all
orders at once: what each filter removes at its place, what it would have
removed had nothing gone before, and which good and toxic documents it costs.

Documents are first counted by the set of filters that they fail (a mask).
There are at most 128 such cells in a part of the corpus, whatever its size.
Each cell then folds across the array of all orders into one weighted struct
for each order and step, and the structs of a part are summed by position.

Filters: A has under 200 words; B repeats its words (fewer than half are
different); C has over 3% capital letters; D holds one of `#$%&*|`; E repeats
the text of a smaller doc_id anywhere in the table.

A null text counts as empty and a null language as the part ''.  A row without
an id passes E.  Rows that repeat the smallest id of a text pass E as well.  A
document without a label is neither good nor toxic.  An empty table has no
parts and gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_by_text(text: Column) -> Column:
    """Mask of the filters A to D that a text fails, one bit each."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, failed filters and labels.

    Equal texts fail the same filters but E, which all rows of a text fail
    except those with its smallest id.  So copies are counted together and no
    row goes back to its text: a text with very many copies costs a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_by_text(text).alias("fails"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    seen = ["digest", "part", "fails", "good", "toxic"]
    by_id = rows.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"]).groupBy("doc_id", *seen).agg(
        F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy(*seen).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("without_id"))
    first_id = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.col("without_id") + F.when(F.col("first.doc_id") == first_id, F.col("first.n")).otherwise(0)
    return (by_text.withColumn("passing", passing)
                   .select("part", "good", "toxic", F.inline(F.array(
                       F.struct("fails", F.col("passing").alias("n")),
                       F.struct((F.col("fails") + REPEATED).alias("fails"), (F.col("n") - F.col("passing")).alias("n")))))
                   .groupBy("part", "good", "toxic", "fails").agg(F.sum("n").alias("n")))


def every_order() -> Column:
    """The array of all orders: name and filter bits in turn."""
    return F.array(*[F.struct(F.lit("".join(order)).alias("name"), F.lit([1 << FILTERS.index(f) for f in order]).alias("bits"))
                     for order in permutations(FILTERS)])


def folded(fails: Column, n: Column, good: Column, toxic: Column) -> Column:
    """One struct for each order and step: what the cell adds to each measure."""
    def at_step(order: Column, step: Column) -> Column:
        here = F.element_at(order["bits"], step)
        before = F.aggregate(F.slice(order["bits"], F.lit(1), step - 1), F.lit(0), lambda mask, bit: mask.bitwiseOR(bit))
        failing, gone = fails.bitwiseAND(here) != 0, fails.bitwiseAND(before) != 0
        def count(condition: Column) -> Column:
            return F.when(condition, n).otherwise(F.lit(0).cast("long"))
        values = [~gone & ~failing, ~gone & failing, gone & failing, fails == here, ~gone & failing & good, ~gone & failing & toxic]
        return F.struct(order["name"].alias("filter_order"), step.alias("step"),
                        *[count(v).alias(m) for m, v in zip(MEASURES, values)])

    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    return F.flatten(F.transform(every_order(), lambda order: F.transform(steps, lambda step: at_step(order, step))))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, with the measures of the filter
    at that step.  `shapley` sums what the filter removes over all orders."""
    summed = (cells(docs, labels).select("part", F.inline(folded(F.col("fails"), F.col("n"), F.col("good"), F.col("toxic"))))
              .groupBy("part", "filter_order", "step").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return summed.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents and their labels."""
    return audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
