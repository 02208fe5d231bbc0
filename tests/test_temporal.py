"""Joins by time, subtotals and sessions, against SQL and plain loops."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators import temporal
from quarry.plans import events, orders

from .oracle import assert_same


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_purchase_last_touch(spark, folder):
    rows = events.purchase_last_touch(spark, folder)
    assert rows.dtypes == [("event_id", "bigint"), ("user_id", "bigint"), ("ts", "timestamp_ntz"), ("value", "double"),
                           ("touch_ts", "timestamp_ntz"), ("touch_type", "string")]
    assert_same(rows, events.PURCHASE_LAST_TOUCH_SQL, folder)


def test_order_value_subtotals(spark, folder):
    assert_same(orders.order_value_subtotals(spark, folder), orders.ORDER_VALUE_SUBTOTALS_SQL, folder)


def test_reorders_after_delivery(spark, folder):
    assert_same(orders.reorders_after_delivery(spark, folder), orders.REORDERS_AFTER_DELIVERY_SQL, folder)


def _times(spark, rows, names):
    return spark.createDataFrame(rows, names).withColumn("t", F.col("t").cast("timestamp_ntz"))


@pytest.mark.parametrize("step", [temporal.SECOND, 7 * temporal.SECOND, temporal.DAY])
def test_slices_do_not_change_a_join(spark, step):
    """Two busy keys, equal times, and rows without a key or a time."""
    rng, zero = random.Random(1), datetime(1970, 1, 1)
    def rows(n):
        return [(rng.choice("aab") if rng.random() < 0.9 else None, str(zero + timedelta(seconds=rng.randrange(-30, 30)))
                 if rng.random() < 0.9 else None, rng.randrange(3)) for _ in range(n)]
    left, right = rows(60), rows(40)
    want = []
    for k, t, v in left:
        earlier = [(u, -w) for j, u, w in right if None not in (k, t, u) and j == k and datetime.fromisoformat(u) < datetime.fromisoformat(t)]
        want.append((k, t, v, -max(earlier, key=lambda e: (datetime.fromisoformat(e[0]), e[1]))[1] if earlier else None))
    names = "k string, t string, v int"
    got = temporal.latest_earlier(_times(spark, left, names), _times(spark, right, names), "k", "t", {"v": "found"}, step)
    assert sorted(((r.k, r.t and str(r.t), r.v, r.found) for r in got.collect()), key=str) == sorted(want, key=str)
    span = 9 * temporal.SECOND
    within = {(r.k, str(r.t)): r.n for r in temporal.count_within(
        _times(spark, left, names), _times(spark, right, names), "k", "t", "t", span, "n", step).collect()}
    assert within == {(k, t): sum(j == k and u is not None and timedelta(0) < datetime.fromisoformat(u) - datetime.fromisoformat(t)
                                  <= timedelta(seconds=9) for j, u, _ in right) for k, t, _ in left if k and t}


def test_sessions_join_across_days_and_in_any_grouping(spark):
    rng, start = random.Random(2), datetime(2024, 3, 1)
    seen = [(rng.choice("ab"), start + timedelta(minutes=20 * rng.randrange(400))) for _ in range(150)]
    want = []
    for key in "ab":
        for t in sorted(t for k, t in seen if k == key):
            if want and want[-1][0] == key and t - want[-1][2] < timedelta(hours=1):
                want[-1][2:] = [t, want[-1][3] + 1]
            else:
                want.append([key, t, t, 1])
    rows = _times(spark, [(k, str(t)) for k, t in seen], "k string, t string").select(
        "k", F.col("t").alias("session_start"), F.col("t").alias("session_end"), F.lit(1).alias("n_messages"))
    hour = 3600 * temporal.SECOND
    once = temporal.joined_sessions(rows, "k", hour)
    early, late = (temporal.joined_sessions(rows.filter(f), "k", hour) for f in ("hour(session_start) % 2 = 0", "hour(session_start) % 2 = 1"))
    for got in (once, temporal.joined_sessions(early.union(late), "k", hour)):
        assert sorted(map(list, got.collect())) == want
