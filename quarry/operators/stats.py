"""Aggregations: profiles, group means, counts, correlation and arg-max rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions.scalar import column, fixed_decimals

STATISTICS = ["count", "mean", "stddev", "min", "max"]


def _stat(name: str, c: str) -> Column:
    x = column(c).cast("double")
    return {"count": F.count(column(c)).cast("double"), "mean": F.avg(x), "stddev": F.stddev_samp(x),
            "min": F.min(x), "max": F.max(x)}[name]


def profile_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: n, mean, sample stddev (null below 2 values), min, max.

    All statistics of all columns come from a single aggregation pass; the
    one-row result is then unpivoted.
    """
    aggs = []
    for c in cols:
        x = column(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(column(c)).alias("n"),
                             F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                             F.min(x).alias("min"), F.max(x).alias("max")))
    return (df.agg(F.array(*aggs).alias("_p"))
              .select(F.inline("_p")))


def profile_text(df: DataFrame, cols: list[str], digits: int = 2) -> DataFrame:
    """`describe()`-style table (summary, one text column per input column),
    each statistic rounded half-even to `digits` with thousands separators."""
    aggs = [_stat(s, c).alias(f"{s}|{c}") for s in STATISTICS for c in cols]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(s).alias("summary"),
                     *[fixed_decimals(column(f"{s}|{c}"), digits).alias(c) for c in cols])
            for s in STATISTICS]
    return one.select(F.inline(F.array(*rows)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def group_mean(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of every numeric column per key, the way `groupBy().mean()` does."""
    return df.groupBy(*[column(k) for k in keys]).agg(
        *[F.avg(column(c)).alias(f"avg({c})") for c in numeric_columns(df)])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null with fewer
    than two such rows or a constant side (instead of a division error)."""
    both = column(x).isNotNull() & column(y).isNotNull()
    xs = F.when(both, column(x).cast("double"))
    ys = F.when(both, column(y).cast("double"))
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xs, ys), denom))


def percent_where(predicate: Column) -> Column:
    """100 x rows where the predicate holds / all rows (null predicates stay
    in the divisor)."""
    return F.lit(100.0) * F.count_if(predicate) / F.count(F.lit(1))


def argmax_rows(df: DataFrame, by: str, partition: list[str] | None = None) -> DataFrame:
    """All rows at the maximum of `by` (per partition key if given), ties kept.

    The overall maximum is a scalar subquery and a per-key maximum an
    aggregate joined back on the key, so no value travels through Python.
    """
    keys = partition or []
    if keys:
        peaks = df.groupBy(*[column(k) for k in keys]).agg(F.max(column(by)).alias("_peak"))
        return df.join(peaks, keys).filter(column(by) == F.col("_peak")).drop("_peak")
    return df.filter(column(by) == df.agg(F.max(column(by))).scalar())
