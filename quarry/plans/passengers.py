"""Passenger-list jobs: missing data, SQL views, rankings, splits, scoring
rules and the survival classifier.

Input columns: PassengerId (unique), Survived 0/1, Pclass, Name, Sex, Age,
SibSp, Parch, Ticket, Fare, Cabin, Embarked.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, missing, relational
from quarry.operators.features import as_array, assemble, category_stages, encoded_names, fit_pipeline
from quarry.operators.features import indexed_categories
from quarry.operators.split import side_by_key
from quarry.session import table

COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
           "Ticket", "Fare", "Cabin", "Embarked"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "passengers").select(*COLUMNS)


# -------------------------------------------------------------- missing data
def passengers_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with no missing value (null or NaN) in any column."""
    return missing.drop_any(passengers(spark, data_dir))


PASSENGERS_COMPLETE_SQL = """
SELECT * FROM passengers WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("Age", "Fare") else "") for c in COLUMNS)


def passengers_mostly_complete(spark: SparkSession, data_dir: str, n_present: int = 11) -> DataFrame:
    """Passengers with at least `n_present` of the twelve values present."""
    return missing.keep_at_least(passengers(spark, data_dir), n_present)


PASSENGERS_MOSTLY_COMPLETE_SQL = """
SELECT * FROM passengers WHERE (""" + " + ".join(
    f"(CASE WHEN {c} IS NULL" + (f" OR isnan({c})" if c in ("Age", "Fare") else "") + " THEN 0 ELSE 1 END)"
    for c in COLUMNS) + ") >= 11"


def passengers_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers whose age is known (not null, not NaN)."""
    return missing.drop_any(passengers(spark, data_dir), subset=["Age"])


PASSENGERS_WITH_AGE_SQL = "SELECT * FROM passengers WHERE Age IS NOT NULL AND NOT isnan(Age)"


def passengers_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text gaps become `missing`, numeric gaps 0.0, and the port gap the main port `S`."""
    df = passengers(spark, data_dir)
    df = missing.fill_text(df, "missing", subset=["Name", "Sex", "Ticket", "Cabin"])
    df = missing.fill_number(df, 0.0, subset=["Age", "Fare"])
    return missing.fill_text(df, "S", subset=["Embarked"])


PASSENGERS_FILLED_SQL = """
SELECT PassengerId, Survived, Pclass, coalesce(Name, 'missing') AS Name, coalesce(Sex, 'missing') AS Sex,
       CASE WHEN Age IS NULL OR isnan(Age) THEN 0.0 ELSE Age END AS Age, SibSp, Parch,
       coalesce(Ticket, 'missing') AS Ticket,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0.0 ELSE Fare END AS Fare,
       coalesce(Cabin, 'missing') AS Cabin, coalesce(Embarked, 'S') AS Embarked
FROM passengers
"""


def passengers_age_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages replaced by the mean of the known ages."""
    df = passengers(spark, data_dir).select("PassengerId", "Age")
    return missing.impute_mean(df, "Age", flag="age_was_missing").select("PassengerId", "Age", "age_was_missing")


PASSENGERS_AGE_IMPUTED_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age, Age IS NULL AS age_was_missing
FROM passengers
"""


# ------------------------------------------------------------ SQL and filters
def passengers_selected(spark: SparkSession, data_dir: str, sex: str = "female",
                        min_age: float = 60.0) -> DataFrame:
    """Select, rename and derive columns through a named SQL view."""
    passengers(spark, data_dir).createOrReplaceTempView("passengers")
    return spark.sql(
        """SELECT PassengerId AS id, Name AS name, Age * 2 AS age_doubled,
                  format_string('%s, class %d', Name, Pclass) AS label,
                  power(Fare, 2) AS fare_squared
           FROM passengers WHERE Sex = :sex AND Age > :min_age""",
        args={"sex": sex, "min_age": min_age})


PASSENGERS_SELECTED_SQL = """
SELECT PassengerId AS id, Name AS name, Age * 2 AS age_doubled,
       Name || ', class ' || CAST(Pclass AS VARCHAR) AS label, power(Fare, 2) AS fare_squared
FROM passengers WHERE Sex = 'female' AND Age > 60
"""

DEFAULT_MATCH = [("Pclass", 1), ("Embarked", "C"), ("Sex", "female")]


def passengers_matching(spark: SparkSession, data_dir: str,
                        conditions: list[tuple[str, object]] | None = None) -> DataFrame:
    """Passengers matching every (column, value) condition."""
    conds = DEFAULT_MATCH if conditions is None else conditions
    return relational.where_equal(passengers(spark, data_dir), conds).select("PassengerId", "Name", "Fare")


def passengers_where(spark: SparkSession, data_dir: str,
                     predicate: str = "Survived = 1 AND Age < 18") -> DataFrame:
    """Passengers matching a SQL predicate written by the caller (by default
    the children who survived)."""
    return passengers(spark, data_dir).filter(predicate).select("PassengerId", "Name", "Age", "Pclass")


PASSENGERS_WHERE_SQL = "SELECT PassengerId, Name, Age, Pclass FROM passengers WHERE Survived = 1 AND Age < 18"

PASSENGERS_MATCHING_SQL = """
SELECT PassengerId, Name, Fare FROM passengers WHERE Pclass = 1 AND Embarked = 'C' AND Sex = 'female'
"""


def fares_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The `n` highest fares, ties by class then passenger id."""
    order = [F.col("Fare").desc_nulls_last(), F.col("Pclass").asc_nulls_last(), F.col("PassengerId").asc()]
    top = relational.top_ranked(passengers(spark, data_dir).select("PassengerId", "Fare", "Pclass"), order, n)
    return top.select("rank", "PassengerId", "Fare", "Pclass")


FARES_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Fare DESC NULLS LAST, Pclass ASC NULLS LAST, PassengerId) AS INTEGER) AS rank,
       PassengerId, Fare, Pclass
FROM passengers ORDER BY Fare DESC NULLS LAST, Pclass ASC NULLS LAST, PassengerId LIMIT 10
"""


def passenger_split(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                    seed: int = 42) -> DataFrame:
    """Side (`train`/`test`) of every passenger, a function of id and seed only."""
    return passengers(spark, data_dir).select(
        "PassengerId", side_by_key(["PassengerId"], train_share, seed).alias("side"))


# ---------------------------------------------------------- scores and rules
def fare_survival_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of Fare as a survival score, ties counting half."""
    return metrics.auc(passengers(spark, data_dir), "Fare", "Survived")


FARE_SURVIVAL_AUC_SQL = """
WITH s AS (SELECT Fare AS s, count(*) FILTER (WHERE Survived = 1) AS pos,
                  count(*) FILTER (WHERE Survived <> 1) AS neg
           FROM passengers WHERE Fare IS NOT NULL AND Survived IS NOT NULL GROUP BY 1),
r AS (SELECT *, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp FROM s)
SELECT sum(neg * (tp - pos + 0.5 * pos)) / (sum(pos) * sum(neg)) AS auc,
       sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM r
"""


def fare_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points of Fare as a survival score."""
    return metrics.curves(passengers(spark, data_dir), "Fare", "Survived")


FARE_SURVIVAL_CURVES_SQL = """
WITH s AS (SELECT Fare AS s, count(*) FILTER (WHERE Survived = 1) AS pos,
                  count(*) FILTER (WHERE Survived <> 1) AS neg
           FROM passengers WHERE Fare IS NOT NULL GROUP BY 1),
r AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM s WINDOW w AS (ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
p AS (SELECT s AS threshold, fp / N AS fpr, tp / P AS tpr, tp / P AS recall, tp / (tp + fp) AS precision FROM r)
SELECT * FROM p
UNION ALL
SELECT NULL, 0.0, 0.0, 0.0, (SELECT precision FROM p ORDER BY threshold DESC LIMIT 1)
"""


def sex_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and hard-label AUC of `female survives`."""
    scored = passengers(spark, data_dir).select(
        "Survived", F.when(F.col("Sex") == "female", 1).otherwise(0).alias("prediction"))
    return metrics.classification_quality(scored, "Survived", "prediction")


SEX_RULE_QUALITY_SQL = """
WITH s AS (SELECT Survived AS y, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS p FROM passengers),
c AS (SELECT k AS c,
             count(*) FILTER (WHERE y = k) AS actual, count(*) FILTER (WHERE p = k) AS predicted,
             count(*) FILTER (WHERE y = k AND p = k) AS tp
      FROM s, (VALUES (0), (1)) v(k) GROUP BY k),
f AS (SELECT *, coalesce(tp / nullif(predicted, 0), 0) AS pr, coalesce(tp / nullif(actual, 0), 0) AS rc FROM c)
SELECT sum(tp) / sum(actual) AS accuracy,
       sum(actual * coalesce(2 * pr * rc / nullif(pr + rc, 0), 0)) / sum(actual) AS weighted_f1,
       avg(rc) FILTER (WHERE actual > 0) AS auc_hard
FROM f
"""


def passengers_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and port as frequency-ordered indices and full one-hot lists."""
    df = passengers(spark, data_dir).select("PassengerId", "Sex", "Embarked")
    out = indexed_categories(df, ["Sex", "Embarked"], keep_all_slots=True)
    return out.select("PassengerId", F.col("Sex_index").alias("sex_index"),
                      F.col("Embarked_index").alias("embarked_index"),
                      F.col("Sex_vec").alias("sex_vec"), F.col("Embarked_vec").alias("embarked_vec"))


PASSENGERS_ONE_HOT_SQL = """
WITH si AS (SELECT Sex AS v, (row_number() OVER (ORDER BY count(*) DESC, Sex) - 1)::DOUBLE AS i
            FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex),
ei AS (SELECT Embarked AS v, (row_number() OVER (ORDER BY count(*) DESC, Embarked) - 1)::DOUBLE AS i
       FROM passengers WHERE Embarked IS NOT NULL GROUP BY Embarked)
SELECT PassengerId, si.i AS sex_index, ei.i AS embarked_index,
       list_transform(range((SELECT count(*) FROM si)), lambda k: CASE WHEN k = si.i THEN 1.0 ELSE 0.0 END) AS sex_vec,
       list_transform(range((SELECT count(*) FROM ei)), lambda k: CASE WHEN k = ei.i THEN 1.0 ELSE 0.0 END) AS embarked_vec
FROM passengers p JOIN si ON p.Sex = si.v JOIN ei ON p.Embarked = ei.v
"""


# ---------------------------------------------------------- survival model
SURVIVAL_NUMERIC = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
SURVIVAL_CATEGORIES = ["Sex", "Embarked"]


def survival_model(spark: SparkSession, data_dir: str, train_share: float = 0.7, seed: int = 42):
    """Fit the survival classifier on the training side of the usable rows.

    Usable rows have every model input present (a missing Cabin does not
    matter).  Returns (fitted pipeline, usable rows with their side).
    """
    used = SURVIVAL_NUMERIC + SURVIVAL_CATEGORIES
    usable = (missing.drop_any(passengers(spark, data_dir), subset=used)
              .withColumn("side", side_by_key(["PassengerId"], train_share, seed))
              .withColumn("label", F.col("Survived").cast("double")))
    stages = category_stages(SURVIVAL_CATEGORIES) + [
        assemble(SURVIVAL_NUMERIC, encoded_names(SURVIVAL_CATEGORIES)),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                           maxIter=200, tol=1e-8),
    ]
    model = fit_pipeline(stages, usable.filter(F.col("side") == "train"))
    return model, usable


def _scored(model, rows: DataFrame) -> DataFrame:
    return (model.transform(rows)
                 .withColumn("p1", as_array("probability")[1])
                 .withColumn("predicted", (F.col("p1") > 0.5).cast("int")))


def survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the survival classifier: AUC from probabilities,
    hard-label AUC, accuracy."""
    model, usable = survival_model(spark, data_dir)
    test = _scored(model, usable.filter(F.col("side") == "test"))
    counts = usable.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                        F.count_if(F.col("side") == "test").alias("n_test"))
    area = metrics.auc(test, "p1", "Survived").select("auc")
    quality = metrics.classification_quality(test, "Survived", "predicted").select("auc_hard", "accuracy")
    return counts.select("n_train", "n_test", area.scalar().alias("auc"),
                         quality.select("auc_hard").scalar().alias("auc_hard"),
                         quality.select("accuracy").scalar().alias("accuracy"))


def survival_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable passenger scored by the survival classifier."""
    model, usable = survival_model(spark, data_dir)
    return _scored(model, usable).select("PassengerId", "side", F.col("p1").alias("probability"),
                                          F.col("predicted").alias("prediction"))


def survival_tree_categories(spark: SparkSession, data_dir: str, most_values: int = 20) -> DataFrame:
    """What a survival tree rests on, when it finds out itself which numeric
    inputs are really categories: those with at most `most_values` different
    values.  The tree may part a category's values in any way and cuts other
    inputs at a threshold.  All passengers with a known age."""
    rows = assemble(SURVIVAL_NUMERIC, output="raw").transform(missing.drop_any(passengers(spark, data_dir), subset=["Age"]))
    stages = [VectorIndexer(inputCol="raw", outputCol="features", maxCategories=most_values),
              DecisionTreeClassifier(featuresCol="features", labelCol="Survived", maxDepth=5, maxBins=max(32, most_values))]
    indexer, tree = fit_pipeline(stages, rows).stages
    found = spark.createDataFrame([(c, k in indexer.categoryMaps, float(tree.featureImportances[k])) for k, c in enumerate(SURVIVAL_NUMERIC)],
                                  "feature string, is_category boolean, importance double")
    counts = rows.select([F.count_distinct(c).alias(c) for c in SURVIVAL_NUMERIC]).unpivot([], SURVIVAL_NUMERIC, "feature", "n_values")
    return counts.join(F.broadcast(found), "feature").select("feature", "n_values", "is_category", "importance")
