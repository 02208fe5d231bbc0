"""Cruise-ship jobs: category index and statistics, sorted listing, feature
vectors and least-squares crew models.

Input columns: Ship_name, Cruise_line, Age, Tonnage, passengers, length,
cabins, passenger_density, crew.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import fixed_decimals
from quarry.operators import metrics, missing, relational
from quarry.operators.features import as_array, assemble, category_stages, encoded_names, fit_pipeline
from quarry.operators.split import side_by_key
from quarry.session import table

SPECS = ["Age", "Tonnage", "passengers", "length", "cabins", "passenger_density"]
ALL_COLUMNS = ["Ship_name", "Cruise_line"] + SPECS + ["crew"]


def ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ship_specs")


def cruise_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cruise lines indexed by falling frequency, ties by name.

    The window sees one row per cruise line: a category list, as small as
    the label list MLlib's StringIndexer keeps in its model.
    """
    counts = ships(spark, data_dir).groupBy("Cruise_line").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("Cruise_line").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


CRUISE_LINE_INDEX_SQL = """
SELECT Cruise_line, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, Cruise_line) - 1)::DOUBLE AS index
FROM ship_specs GROUP BY Cruise_line
"""


def cruise_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship count, distinct names, largest crew and crew spread as text."""
    return ships(spark, data_dir).groupBy("Cruise_line").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("Ship_name").alias("n_names"),
        F.max("crew").alias("max_crew"), fixed_decimals(F.stddev_samp("crew"), 2).alias("crew_stddev"))


CRUISE_LINE_STATS_SQL = """
SELECT Cruise_line, count(*) AS n, count(DISTINCT Ship_name) AS n_names, max(crew) AS max_crew,
       CASE WHEN count(crew) >= 2 THEN format('{:,.2f}', stddev_samp(crew)) END AS crew_stddev
FROM ship_specs GROUP BY Cruise_line
"""


def ships_sorted(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First `n` ships by cruise line ascending, tonnage descending."""
    order = [F.col("Cruise_line").asc(), F.col("Tonnage").desc(), F.col("Ship_name").asc(),
             F.col("Age").asc(), F.col("crew").asc()]
    cols = ["Cruise_line", "Tonnage", "Ship_name", "Age", "crew"]
    return relational.top_ranked(ships(spark, data_dir).select(*cols), order, n).select("rank", *cols)


SHIPS_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Cruise_line, Tonnage DESC, Ship_name, Age, crew) AS INTEGER) AS rank,
       Cruise_line, Tonnage, Ship_name, Age, crew
FROM ship_specs ORDER BY Cruise_line, Tonnage DESC, Ship_name, Age, crew LIMIT 100
"""


def ship_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric specs as one feature list per ship, with crew as label."""
    assembler = assemble(SPECS)
    assembler.setHandleInvalid("skip")
    out = assembler.transform(ships(spark, data_dir))
    return out.select("Ship_name", "Cruise_line", as_array("features").alias("features"),
                      F.col("crew").cast("double").alias("label"))


SHIP_FEATURE_VECTORS_SQL = """
SELECT Ship_name, Cruise_line, [Age::DOUBLE, Tonnage, passengers, length, cabins, passenger_density] AS features,
       crew AS label
FROM ship_specs WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in SPECS)


def usable_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.drop_any(ships(spark, data_dir), subset=SPECS + ["crew"])


def crew_regression(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                    seed: int = 42) -> DataFrame:
    """Least squares of crew on six specs plus the cruise line as a category;
    held-out error on a split keyed by the whole row."""
    rows = usable_ships(spark, data_dir).withColumn(
        "side", side_by_key(ALL_COLUMNS, train_share, seed))
    stages = category_stages(["Cruise_line"]) + [
        assemble(SPECS, encoded_names(["Cruise_line"])),
        LinearRegression(featuresCol="features", labelCol="crew", regParam=0.0, solver="auto"),
    ]
    model = fit_pipeline(stages, rows.filter(F.col("side") == "train"))
    test = model.transform(rows.filter(F.col("side") == "test"))
    counts = rows.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                      F.count_if(F.col("side") == "test").alias("n_test"))
    quality = metrics.regression_quality(test, "crew")
    return counts.select("n_train", "n_test",
                         *[quality.select(c).scalar().alias(c)
                           for c in ["rmse", "mse", "mae", "r2", "explained_variance"]])


def crew_linreg_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual diagnostics of least squares of crew on the six specs."""
    rows = usable_ships(spark, data_dir)
    fitted = LinearRegression(featuresCol="features", labelCol="crew", regParam=0.0,
                              solver="normal").fit(assemble(SPECS).transform(rows))
    scored = fitted.transform(assemble(SPECS).transform(rows))
    resid = F.col("crew") - F.col("prediction")
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.min(resid).alias("min_residual"),
                       F.max(resid).alias("max_residual"),
                       (1 - F.try_divide(F.sum(resid * resid), F.var_pop("crew") * F.count(F.lit(1))))
                       .alias("r2"))
    return stats.select("n", (F.col("n") - len(SPECS) - 1).alias("degrees_of_freedom"),
                        "min_residual", "max_residual", "r2")


def ship_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's `describe()` of the ship table: count, mean, sample stddev,
    min and max of every numeric and text column, as text cells (mean and
    stddev are null for text)."""
    return ships(spark, data_dir).describe()
