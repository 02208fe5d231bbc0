"""Similar movies, correlated tickers, and choices between models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import passengers, prices

from .oracle import assert_same


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ticker_correlation(spark, folder):
    assert_same(prices.ticker_correlation(spark, folder), prices.TICKER_CORRELATION_SQL, folder)


def test_ticker_blocks_do_not_change_the_result(spark, sf_tiny):
    assert_same(prices.ticker_correlation(spark, sf_tiny, block=2), prices.TICKER_CORRELATION_SQL, sf_tiny)


def test_tree_finds_categories_itself(spark, folder):
    got = {r.feature: r for r in passengers.survival_tree_categories(spark, folder).collect()}
    known = passengers.passengers(spark, folder).filter("Age is not null")
    assert set(got) == set(passengers.SURVIVAL_NUMERIC)
    for c, r in got.items():
        assert r.n_values == known.select(c).distinct().count() and r.is_category == (r.n_values <= 20) and r.importance >= 0
    assert math.isclose(sum(r.importance for r in got.values()), 1, abs_tol=1e-6)
    assert got["Pclass"].is_category and not got["Age"].is_category


def test_order_of_a_category_does_not_matter(spark, sf_small, scratch_dir):
    rows = passengers.passengers(spark, sf_small)
    rows.withColumn("Pclass", F.lit(4) - F.col("Pclass")).write.parquet(f"{scratch_dir}/passengers.parquet")
    one, other = ({r.feature: r.importance for r in passengers.survival_tree_categories(spark, d).collect()} for d in (sf_small, scratch_dir))
    assert all(math.isclose(one[c], other[c], abs_tol=1e-9) for c in one)
