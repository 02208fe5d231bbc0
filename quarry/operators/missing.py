"""Missing-data operators.  NaN counts as missing wherever rows are dropped
or filled, as in Spark's `na` functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import column as named


def drop_any(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of `subset` (default: all columns)."""
    return df.na.drop(how="any", subset=subset)


def drop_all(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null."""
    return df.na.drop(how="all")


def keep_at_least(df: DataFrame, n_present: int) -> DataFrame:
    """Keep rows with at least `n_present` non-null, non-NaN values."""
    return df.na.drop(thresh=n_present)


def fill_text(df: DataFrame, text: str, subset: list[str] | None = None) -> DataFrame:
    """Fill nulls of string columns (only `subset` if given)."""
    return df.na.fill(text, subset=subset)


def fill_number(df: DataFrame, value: float, subset: list[str] | None = None) -> DataFrame:
    """Fill nulls and NaN of numeric columns (only `subset` if given)."""
    return df.na.fill(value, subset=subset)


def impute_mean(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Replace nulls in `column` with the exact mean of its non-null values.

    The mean is a scalar subquery of the same plan: Spark computes it once
    and hands the value to every task, so nothing is collected by the caller
    and integer columns are not truncated the way `na.fill` would.
    """
    mean: Column = df.agg(F.avg(named(column))).scalar()
    out = df.withColumn(flag, named(column).isNull()) if flag else df
    return out.withColumn(column, F.coalesce(named(column).cast("double"), mean))
