import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import metrics, missing, stats
from quarry.operators.features import assemble, category_stages, encoded_names, fit_pipeline
from quarry.operators.text import distributed_rank


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "score double, label int, prediction double")
    row = metrics.auc(empty, "score", "label").first()
    assert row.auc is None and row.n_pos == 0 and row.n_neg == 0
    assert metrics.curves(empty, "score", "label").count() == 0
    q = metrics.regression_quality(empty, "label", "prediction").first()
    assert q.rmse is None
    assert stats.profile_long(empty, ["score"]).first().n == 0


def test_all_null_rows_and_nan(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), "x"), (1.0, None)], "v double, s string")
    assert missing.drop_all(df).count() == 2
    assert missing.drop_any(df).count() == 0
    assert missing.keep_at_least(df, 1).count() == 2
    filled = missing.fill_number(missing.fill_text(df, "missing"), 0.0).collect()
    assert [(r.v, r.s) for r in filled] == [(0.0, "missing"), (0.0, "x"), (1.0, "missing")]


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0)], "s double, y int")
    assert metrics.auc(df, "s", "y").first().auc == (1 + 1 + 1 + 0.5) / 4


def test_unseen_category_scores_without_error(spark):
    train = spark.createDataFrame([("a", 1.0, 2.0), ("b", 2.0, 4.0), ("a", 3.0, 6.5)], "cat string, x double, y double")
    test = spark.createDataFrame([("c", 1.0, 2.0)], "cat string, x double, y double")
    from pyspark.ml.regression import LinearRegression
    model = fit_pipeline(category_stages(["cat"]) + [assemble(["x"], encoded_names(["cat"])),
                                                      LinearRegression(labelCol="y", regParam=0.0)], train)
    out = model.transform(test).first()
    assert list(out["cat__vec"].toArray()) == [0.0, 0.0] and math.isfinite(out.prediction)


def test_distributed_rank_matches_a_sort(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), (F.col("id") % 3).alias("g"))
    ranked = distributed_rank(df, [F.col("g").desc(), F.col("v").asc()], "r")
    got = [(r.g, r.v) for r in ranked.orderBy("r").collect()]
    assert got == sorted(got, key=lambda t: (-t[0], t[1]))
    assert sorted(r.r for r in ranked.collect()) == list(range(1000))


def test_zero_divisor_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "a double, b double")
    from quarry.functions.scalar import safe_ratio
    assert [r.q for r in df.select(safe_ratio("a", "b").alias("q")).collect()] == [None, None]
    assert df.agg(stats.pearson("a", "b").alias("r")).first().r is None
