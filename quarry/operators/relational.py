"""Projection, filter, sort and union operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import column


def where_equal(df: DataFrame, conditions: list[tuple[str, object]] | None = None) -> DataFrame:
    """AND of `column == value` conditions; values are literals, never SQL
    text, so a value holding a quote matches literally.  A null never
    matches; no conditions keeps every row."""
    if not conditions:
        return df
    test: Column = reduce(lambda a, b: a & b, [column(c) == F.lit(v) for c, v in conditions])
    return df.filter(test)


def lookup(df: DataFrame, key: str, value, fields: list[str]) -> DataFrame:
    """Rows where column `key` equals `value`, projected to `fields`."""
    return df.filter(column(key) == F.lit(value)).select(*[column(f) for f in fields])


def top_ranked(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """First `n` rows in `order` with their 1-based rank.

    `orderBy(...).limit(n)` plans as a per-partition top-n followed by a
    merge of at most n rows per partition, so no full sort or single-task
    window over the whole table is needed; the rank is numbered over those
    n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_by_position(left: DataFrame, right: DataFrame, as_text: bool = False) -> DataFrame:
    """Concatenate by column position; names come from the left.

    With `as_text` both sides are cast to strings first, so mixing a typed
    and an all-text table gives an all-text result instead of a failed cast.
    """
    if as_text:
        left = left.select([column(c).cast("string").alias(c) for c in left.columns])
        right = right.select([column(c).cast("string").alias(c) for c in right.columns])
    return left.union(right)


def count_differences(left: DataFrame, right: DataFrame, n_left: str, n_right: str) -> DataFrame:
    """Rows that two tables don't hold equally often, with how often each holds
    them.  Nulls equal each other; columns match by position and keep the
    names of the left."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = left.select("*", one.alias(n_left), none.alias(n_right)).union(right.select("*", none, one))
    return (both.groupBy(*[column(c) for c in left.columns]).agg(F.sum(n_left).alias(n_left), F.sum(n_right).alias(n_right))
                .filter(column(n_left) != column(n_right)))


def cast_to(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select columns by position and convert each to the requested type;
    a value that does not convert becomes null."""
    return df.select([column(src).try_cast(t).alias(name)
                      for src, (name, t) in zip(df.columns, schema)])
