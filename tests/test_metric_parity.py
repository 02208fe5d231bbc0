"""Metrics written as aggregations equal MLlib's evaluators."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.operators.features import assemble
from quarry.plans import passengers, shop


def test_auc_equals_the_binary_evaluator(spark, sf_small):
    df = passengers.passengers(spark, sf_small).select(F.col("Fare"), F.col("Survived").cast("double").alias("y"))
    ours = metrics.auc(df, "Fare", "y").first().auc
    theirs = BinaryClassificationEvaluator(rawPredictionCol="Fare", labelCol="y", metricName="areaUnderROC",
                                           numBins=0).evaluate(df)
    assert math.isclose(ours, theirs, rel_tol=1e-9)


def test_class_figures_equal_the_multiclass_evaluator(spark, sf_small):
    df = passengers.passengers(spark, sf_small).select(
        F.col("Survived").cast("double").alias("y"),
        F.when(F.col("Sex") == "female", 1.0).otherwise(0.0).alias("p"))
    ours = metrics.classification_quality(df, "y", "p").first()
    for name, value in (("accuracy", ours.accuracy), ("weightedFMeasure", ours.weighted_f1)):
        theirs = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p", metricName=name).evaluate(df)
        assert math.isclose(value, theirs, rel_tol=1e-9), name
    hard = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", numBins=0).evaluate(df)
    assert math.isclose(ours.auc_hard, hard, rel_tol=1e-9)


def test_regression_figures_equal_the_regression_evaluator(spark, sf_small):
    rows = assemble(shop.USAGE).transform(shop.usable_customers(spark, sf_small))
    scored = LinearRegression(labelCol=shop.LABEL, regParam=0.0).fit(rows).transform(rows)
    ours = metrics.regression_quality(scored, shop.LABEL).first()
    for name, value in (("rmse", ours.rmse), ("mse", ours.mse), ("mae", ours.mae), ("r2", ours.r2),
                        ("var", ours.explained_variance)):
        theirs = RegressionEvaluator(labelCol=shop.LABEL, predictionCol="prediction", metricName=name).evaluate(scored)
        assert math.isclose(value, theirs, rel_tol=1e-7), name
