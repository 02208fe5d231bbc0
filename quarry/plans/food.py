"""Food-preservation jobs: spoilage rates by preservative level and the
ranking of preservatives by how much they explain spoilage.

Input columns: A, B, D (int), C (double), Spoiled (0.0 / 1.0).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.features import assemble
from quarry.session import table

INPUTS = ["A", "B", "C", "D"]


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "food_batches")


def food_spoilage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch count and spoiled share per level of C rounded half-up."""
    return (batches(spark, data_dir)
            .groupBy(F.round("C", 0).cast("int").alias("c_level"))
            .agg(F.count(F.lit(1)).alias("n"),
                 (F.lit(100.0) * F.count_if(F.col("Spoiled") == 1) / F.count(F.lit(1))).alias("pct_spoiled")))


FOOD_SPOILAGE_RATES_SQL = """
SELECT CAST(CASE WHEN C >= 0 THEN floor(C + 0.5) ELSE -floor(-C + 0.5) END AS INTEGER) AS c_level,
       count(*) AS n, 100.0 * count(*) FILTER (WHERE Spoiled = 1) / count(*) AS pct_spoiled
FROM food_batches GROUP BY 1
"""


def feature_ranking(importances: list[float], names: list[str], spark: SparkSession) -> DataFrame:
    """(feature, importance, rank) from a fitted model's importance vector:
    rank 1 is the most important, ties by name."""
    rows = spark.createDataFrame(list(zip(names, [float(v) for v in importances])),
                                 "feature string, importance double")
    # One row per model feature reaches this window.
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def spoilage_root_cause(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Preservatives ranked by impurity importance in a 20-tree forest fit
    on all batches."""
    rows = assemble(INPUTS).transform(batches(spark, data_dir)).withColumnRenamed("Spoiled", "label")
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20,
                                   maxDepth=5, seed=seed, cacheNodeIds=True).fit(rows)
    return feature_ranking(model.featureImportances.toArray().tolist(), INPUTS, spark)
