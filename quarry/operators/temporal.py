"""Joins and totals by time: what came last, how much until now, which
messages form a session.

Time runs in slices.  A row sees the earlier rows of its own slice, and of all
earlier slices only their summary.  So a key that holds a large share of all
rows is worked on by as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import wall_micros

SECOND = 1_000_000
DAY = 86_400 * SECOND


def _running(rows: DataFrame, keys: list[str], value: str, total: Callable[[str], Column], merge: Callable[[Column, Column], Column],
             upto: int, step: int) -> DataFrame:
    """Adds `running`: the `total` of `value` over the rows of the same keys
    whose time `_at` (microseconds) is at most `upto` later than the row's."""
    sliced = rows.withColumn("_slice", F.floor(F.col("_at") / step))
    by_slice = sliced.groupBy(*keys, "_slice").agg(total(value).alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slice.select(*keys, "_slice", total("_part").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, upto)
    return (sliced.withColumn("_inside", total(value).over(inside)).join(carried, [*keys, "_slice"])
                  .withColumn("running", merge(F.col("_carried"), F.col("_inside"))).drop("_slice", "_inside", "_carried"))


def latest_earlier(left: DataFrame, right: DataFrame, key: str, time: str, fields: dict[str, str], step: int = DAY) -> DataFrame:
    """As-of join: every row of `left` with the values of the latest row of
    `right` that has the same key and an earlier time, however long ago.

    `fields` maps columns of `right` to their names in the result.  If several
    rows share that time, the smallest values win.  A left row without key,
    time or earlier row keeps nulls.  No row is lost or repeated."""
    at = wall_micros(time)
    last = (right.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, at.alias("_at"))
                 .agg(F.min(F.struct(*fields)).alias("_found"))
                 .select(key, "_at", F.lit(None).alias("_row"), F.struct("_at", "_found").alias("_last")))
    rows = left.select(F.struct("*").alias("_row"), F.col(key), at.alias("_at"))
    usable = F.col(key).isNotNull() & F.col("_at").isNotNull()
    found = _running(rows.filter(usable).unionByName(last, allowMissingColumns=True), [key], "_last", F.max, F.greatest, -1, step)
    return found.filter(F.col("_row").isNotNull()).unionByName(rows.filter(~usable), allowMissingColumns=True).select(
        "_row.*", *[F.col(f"running._found.{c}").alias(name) for c, name in fields.items()])


def count_within(left: DataFrame, right: DataFrame, key: str, time: str, right_time: str, span: int, name: str,
                 step: int = 30 * DAY) -> DataFrame:
    """(key, time, `name`) for every different key and time of `left`: how many
    rows of `right` with the same key come later, by `span` microseconds at most.

    That is the difference of two running totals, so no pair of rows is ever
    formed, and a busy key costs its rows and not their product."""
    times = left.select(key, time).filter(F.col(key).isNotNull() & F.col(time).isNotNull()).distinct()
    probes = times.select(key, time, F.inline(F.array(F.struct(wall_micros(time).alias("_at"), F.lit(-1).alias("_sign")),
                                                      F.struct((wall_micros(time) + span).alias("_at"), F.lit(1).alias("_sign")))))
    events = (right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
                   .groupBy(key, wall_micros(right_time).alias("_at")).agg(F.count(F.lit(1)).alias("_n")))
    totals = _running(probes.unionByName(events, allowMissingColumns=True), [key], "_n", F.sum,
                      lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), 0, step)
    return totals.filter(F.col("_sign").isNotNull()).groupBy(key, time).agg(F.sum(F.col("_sign") * F.col("running")).alias(name))


def joined_sessions(parts: DataFrame, key: str, pause: int) -> DataFrame:
    """Sessions of (key, session_start, session_end, n_messages) from parts of
    sessions: parts less than `pause` microseconds apart belong together.

    Parts of a day are joined first and the days of a key then, so the second
    step sees few rows of a busy key.  Joining joined sessions again with later
    parts gives the same as joining all parts at once."""
    start, end = wall_micros("session_start"), wall_micros("session_end")

    def join(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
        before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = rows.withColumn("_opens", F.when(start - before < pause, 0).otherwise(1))
        return (opens.withColumn("_number", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                     .groupBy(*keys, "_number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                                    F.sum("n_messages").alias("n_messages")))

    by_day = join(parts.withColumn("_day", F.to_date("session_start")), [key, "_day"])
    return join(by_day.drop("_number"), [key]).select(key, "session_start", "session_end", "n_messages")
