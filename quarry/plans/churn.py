"""Client churn jobs: onboarding counts, logistic-regression coefficients,
and a model that scores the accounts still to be labelled.

Input columns: Names, Age, Total_Purchase, Account_Manager, Years,
Num_Sites, Onboard_date, Location, Company, Churn (null for new accounts).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, missing
from quarry.operators.features import as_array, assemble
from quarry.operators.models import ModelVersions
from quarry.operators.split import side_by_key
from quarry.session import table, work_dir

FEATURES = ["Age", "Total_Purchase", "Account_Manager", "Years", "Num_Sites"]


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "churn_accounts")


def churn_onboard_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts onboarded per year and month, with churn among labelled ones."""
    return (accounts(spark, data_dir)
            .groupBy(F.year("Onboard_date").alias("year"), F.month("Onboard_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("Churn").alias("n_labelled"),
                 F.count_if(F.col("Churn") == 1).alias("n_churned"))
            .withColumn("pct_churned", F.try_divide(F.col("n_churned") * 100.0, F.col("n_labelled"))))


CHURN_ONBOARD_BY_YEAR_SQL = """
SELECT CAST(year(Onboard_date) AS INTEGER) AS year, CAST(month(Onboard_date) AS INTEGER) AS month,
       count(*) AS n, count(Churn) AS n_labelled, count(*) FILTER (WHERE Churn = 1) AS n_churned,
       100.0 * count(*) FILTER (WHERE Churn = 1) / nullif(count(Churn), 0) AS pct_churned
FROM churn_accounts GROUP BY 1, 2
"""


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = accounts(spark, data_dir).filter(F.col("Churn").isNotNull())
    return missing.drop_any(rows, subset=FEATURES).withColumn("label", F.col("Churn").cast("double"))


def _logistic(max_iter: int = 1000) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                              maxIter=max_iter, tol=1e-12)


def churn_logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients of churn on five figures."""
    model = _logistic().fit(assemble(FEATURES).transform(labelled(spark, data_dir)))
    values = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    return spark.createDataFrame(list(zip(FEATURES + ["intercept"], values)), "term string, coefficient double")


def _score(model, rows: DataFrame) -> DataFrame:
    return (model.transform(rows)
                 .withColumn("probability_1", as_array("probability")[1])
                 .withColumn("predicted", (F.col("probability_1") > 0.5).cast("int")))


def churn_train_and_score(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Fit on every labelled account and score the unlabelled ones; accounts
    that lack one of the features have no score and are left out.

    The quality of the same model (see `churn_model_quality`) is written as a
    table to the folder `report`, by default a new one in the job's working
    folder."""
    features = assemble(FEATURES)
    model, quality = _judged_model(spark, data_dir)
    quality.write.parquet(report or work_dir(spark, "churn-model-quality"))
    new = accounts(spark, data_dir).filter(F.col("Churn").isNull()).dropna(subset=FEATURES)
    scored = _score(model, features.transform(new))
    return scored.select("Names", "Company", F.col("probability_1").alias("probability"),
                         F.col("predicted").alias("prediction"))


def churn_model_quality(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                        seed: int = 42) -> DataFrame:
    """Quality of the churn model: training AUC and accuracy of the model fit
    on all labelled rows, the majority-class share, and held-out AUC of a
    model fit on a repeatable 70% of them (split by the whole row)."""
    return _judged_model(spark, data_dir, train_share, seed)[1]


def _judged_model(spark: SparkSession, data_dir: str, train_share: float = 0.7, seed: int = 42):
    """The model fit on all labelled rows, and its quality as one row."""
    features = assemble(FEATURES)
    rows = features.transform(labelled(spark, data_dir))
    keyed = rows.withColumn("side", side_by_key(["Names", "Company", "Onboard_date"] + FEATURES,
                                                train_share, seed))
    # The two fits are independent; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        whole, part = pool.map(lambda df: _logistic(200).fit(df), [rows, keyed.filter(F.col("side") == "train")])
    full = _score(whole, rows)
    held = _score(part, keyed.filter(F.col("side") == "test"))
    base = rows.agg(F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"))
    return whole, base.select(
        metrics.auc(full, "probability_1", "label").select("auc").scalar().alias("train_auc"),
        metrics.classification_quality(full, "label", "predicted").select("accuracy").scalar()
            .alias("train_accuracy"),
        "majority_share",
        metrics.auc(held, "probability_1", "label").select("auc").scalar().alias("held_out_auc"))


def churn_model_versions(spark: SparkSession, data_dir: str, before: str = "2014-01-01", folder: str | None = None) -> DataFrame:
    """Scores of the unlabelled accounts by two saved versions of the churn
    model: one fitted on the accounts onboarded before a date, the next one on
    all labelled accounts.  Only loaded models score.

    `folder` keeps the versions, by default a new one in the job's working
    folder.  In a folder that holds versions already, the new ones follow them."""
    rows, saved = labelled(spark, data_dir), ModelVersions(spark, folder or work_dir(spark, "churn-models"))
    stages = Pipeline(stages=[assemble(FEATURES), _logistic(200)])
    parts = [(rows.filter(F.col("Onboard_date") < F.lit(before).cast("timestamp_ntz")), f"onboarded before {before}"), (rows, "all labelled accounts")]
    numbers = [saved.save(stages.fit(part), note) for part, note in parts]
    new = accounts(spark, data_dir).filter(F.col("Churn").isNull()).dropna(subset=FEATURES)
    first, second = (_score(saved.load(n), new).select(F.lit(n).alias("version"), "Names", "Company", F.col("probability_1").alias("probability"))
                     for n in numbers)
    return first.union(second)
