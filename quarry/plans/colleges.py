"""College jobs: group counts and a comparison of tree ensembles at telling
private from public colleges."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.operators.features import as_array, assemble
from quarry.operators.split import side_by_key
from quarry.session import table

NUMERIC = ["Apps", "Accept", "Enroll", "Top10perc", "Top25perc", "F_Undergrad", "P_Undergrad",
           "Outstate", "Room_Board", "Books", "Personal", "PhD", "Terminal", "S_F_Ratio",
           "perc_alumni", "Expend", "Grad_Rate"]


def colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "colleges")


def college_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges per private flag, mean graduation rate, and rates above 100."""
    return colleges(spark, data_dir).groupBy("Private").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Grad_Rate").alias("mean_grad_rate"),
        F.count_if(F.col("Grad_Rate") > 100).alias("n_grad_over_100"))


COLLEGE_GROUP_COUNTS_SQL = """
SELECT Private, count(*) AS n, avg(Grad_Rate) AS mean_grad_rate,
       count(*) FILTER (WHERE Grad_Rate > 100) AS n_grad_over_100
FROM colleges GROUP BY Private
"""


def tree_models(seed: int = 42) -> dict:
    # Node ids are cached between levels instead of re-walking each tree: the
    # same trees, less work per level on large inputs.
    common = dict(featuresCol="features", labelCol="label", maxDepth=5, seed=seed, cacheNodeIds=True)
    return {
        "tree": DecisionTreeClassifier(**common),
        "forest": RandomForestClassifier(numTrees=20, **common),
        "boosted": GBTClassifier(maxIter=20, stepSize=0.1, **common),
    }


def college_tree_comparison(spark: SparkSession, data_dir: str, train_share: float = 0.6,
                            seed: int = 42) -> DataFrame:
    """Tree, forest and boosted trees on one split by School: test accuracy
    and AUC of each model's continuous score."""
    rows = (assemble(NUMERIC).transform(colleges(spark, data_dir))
            .select("School", "features", (F.col("Private") == "Yes").cast("double").alias("label"))
            .withColumn("side", side_by_key(["School"], train_share, seed)))
    # The three fits read the same assembled rows many times; keep them once.
    train = rows.filter(F.col("side") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.filter(F.col("side") == "test")
    # The three fits are independent Spark jobs; run them side by side, as
    # MLlib's own tuning does with its `parallelism` setting.
    estimators = tree_models(seed)
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        fitted = dict(zip(estimators, pool.map(lambda e: e.fit(train), estimators.values())))
    results = []
    for name, model in fitted.items():
        scored = (model.transform(test)
                  .withColumn("p1", as_array("probability")[1]))
        quality = metrics.classification_quality(scored, "label", "prediction")
        area = metrics.auc(scored, "p1", "label")
        results.append(area.select(F.lit(name).alias("model"), (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
                                   quality.select("accuracy").scalar().alias("accuracy"), "auc"))
    # The models are fitted; the result only reads the test rows.
    train.unpersist()
    return reduce(DataFrame.unionByName, results)
