"""Online-shop customer jobs: yearly spend regression and e-mail domains.

Input columns: Email, Address, Avatar, Avg_Session_Length, Time_on_App,
Time_on_Website, Length_of_Membership, Yearly_Amount_Spent.  A repeated Email
is an exact copy of the customer's row.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import email_domain
from quarry.operators import metrics, missing, stats
from quarry.operators.features import assemble
from quarry.operators.split import side_by_key
from quarry.session import table, work_dir

USAGE = ["Avg_Session_Length", "Time_on_App", "Time_on_Website", "Length_of_Membership"]
LABEL = "Yearly_Amount_Spent"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "shop_customers")


def usable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Email with every model column present."""
    return missing.drop_any(customers(spark, data_dir).dropDuplicates(["Email"]), subset=USAGE + [LABEL])


def spend_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct customers, and customers dropped for a missing
    model column."""
    rows = customers(spark, data_dir)
    present = F.lit(True)
    for c in USAGE + [LABEL]:
        present = present & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    per_email = rows.groupBy("Email").agg(F.bool_and(present).alias("ok"), F.count(F.lit(1)).alias("copies"))
    return per_email.agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_customers"),
                         F.count_if(~F.col("ok")).alias("n_dropped"))


def spend_regression(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                     seed: int = 42, report: str | None = None) -> DataFrame:
    """Least squares of yearly spend on four usage figures, split by Email;
    error figures on the held-out customers.  The counts of customers read
    and dropped (`spend_input_counts`) are written as a table to the folder
    `report`, by default a new one in the job's working folder."""
    spend_input_counts(spark, data_dir).write.parquet(report or work_dir(spark, "spend-input-counts"))
    rows = usable_customers(spark, data_dir).withColumn("side", side_by_key(["Email"], train_share, seed))
    features = assemble(USAGE)
    train = features.transform(rows.filter(F.col("side") == "train"))
    model = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal").fit(train)
    test = model.transform(features.transform(rows.filter(F.col("side") == "test")))
    counts = rows.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                      F.count_if(F.col("side") == "test").alias("n_test"))
    quality = metrics.regression_quality(test, LABEL)
    return counts.select("n_train", "n_test",
                         *[quality.select(c).scalar().alias(c)
                           for c in ["rmse", "mse", "mae", "r2", "explained_variance"]])


def linear_coefficients(model, names: list[str], spark: SparkSession) -> DataFrame:
    """(term, coefficient) rows of a fitted linear model, intercept last."""
    values = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    return spark.createDataFrame(list(zip(names + ["intercept"], values)), "term string, coefficient double")


def spend_linreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of yearly spend on the usage figures, all customers."""
    rows = assemble(USAGE).transform(usable_customers(spark, data_dir))
    model = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal").fit(rows)
    return linear_coefficients(model, USAGE, spark)


def spend_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which usage figures drive yearly spend: standard error, t value and
    two-sided p value of each coefficient of `spend_linreg_coefficients`.  A p
    value below 1e-9 is given as 0."""
    rows = assemble(USAGE).transform(usable_customers(spark, data_dir))
    model = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal").fit(rows)
    fit = model.summary
    tests = [[float(v) for v in figures] for figures in (fit.coefficientStandardErrors, fit.tValues, fit.pValues)]
    found = spark.createDataFrame(list(zip(USAGE + ["intercept"], [*map(float, model.coefficients), float(model.intercept)], *tests)),
                                  "term string, coefficient double, std_error double, t_value double, p_value double")
    return found.withColumn("p_value", F.when(F.col("p_value") < 1e-9, 0.0).otherwise(F.col("p_value")))


def customer_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per lower-cased e-mail domain (null is a group)."""
    return (customers(spark, data_dir).select("Email").distinct()
            .groupBy(email_domain("Email").alias("domain")).agg(F.count(F.lit(1)).alias("n")))


CUSTOMER_EMAIL_DOMAINS_SQL = """
SELECT CASE WHEN strpos(Email, '@') > 0 THEN nullif(lower(substr(Email, strpos(Email, '@') + 1)), '') END AS domain,
       count(*) AS n
FROM (SELECT DISTINCT Email FROM shop_customers) GROUP BY 1
"""


def shop_spend_by_avatar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric customer figure per Avatar colour, one row per
    distinct customer (repeated rows are copies)."""
    return stats.group_mean(customers(spark, data_dir).dropDuplicates(["Email"]), ["Avatar"])


SHOP_SPEND_BY_AVATAR_SQL = """
SELECT Avatar, """ + ", ".join(f'avg({c}) AS "avg({c})"' for c in USAGE + [LABEL]) + """
FROM (SELECT DISTINCT ON (Email) * FROM shop_customers) GROUP BY Avatar
"""


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend of every customer by least squares on the usage figures,
    fitted on the existing customers.  New customers (`is_new`) get a
    prediction, existing ones also their residual.  Customers that lack a
    usage figure are left out."""
    features = assemble(USAGE)
    model = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal").fit(
        features.transform(usable_customers(spark, data_dir)))
    old = customers(spark, data_dir).select("Email", *USAGE, LABEL, F.lit(False).alias("is_new"))
    new = table(spark, data_dir, "shop_signups").select("Email", *USAGE, F.lit(None).cast("double").alias(LABEL),
                                                        F.lit(True).alias("is_new"))
    known = missing.drop_any(old.union(new).dropDuplicates(["Email", "is_new"]), subset=USAGE)
    return model.transform(features.transform(known)).select(
        "Email", "is_new", "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))
