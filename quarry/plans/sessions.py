"""Server break-in session jobs: scaling, k-means segments, costs against
fixed centres, and typing-speed tiers.

Input columns: Session_Connection_Time, Bytes_Transferred, Kali_Trace_Used,
Servers_Corrupted, Pages_Corrupted, Location, WPM_Typing_Speed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import speed_tier
from quarry.operators.features import as_array, assemble
from quarry.session import table

FEATURES = ["Session_Connection_Time", "Bytes_Transferred", "Kali_Trace_Used",
            "Servers_Corrupted", "Pages_Corrupted", "WPM_Typing_Speed"]


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "net_sessions")


def typing_speed_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """none / small / big typing-speed tier, raised by 5 with the Kali trace."""
    return sessions(spark, data_dir).select(
        "Location", "WPM_Typing_Speed", "Kali_Trace_Used",
        speed_tier("WPM_Typing_Speed", "Kali_Trace_Used").alias("tier"))


TYPING_SPEED_TIER_SQL = """
SELECT Location, WPM_Typing_Speed, Kali_Trace_Used,
       CASE WHEN WPM_Typing_Speed <= 60 + (CASE WHEN Kali_Trace_Used = 1 THEN 5 ELSE 0 END) THEN 'none'
            WHEN WPM_Typing_Speed <= 80 + (CASE WHEN Kali_Trace_Used = 1 THEN 5 ELSE 0 END) THEN 'small'
            WHEN WPM_Typing_Speed IS NOT NULL THEN 'big' END AS tier
FROM net_sessions
"""


def scaled_vectors(rows: DataFrame):
    """Assemble the features and divide each by its sample standard
    deviation, not centred.  Returns (rows with `scaled`, stddev list)."""
    assembled = assemble(FEATURES).transform(rows)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True).fit(assembled)
    return scaler.transform(assembled), [float(s) for s in scaler.std.toArray()]


def session_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature divided by its sample standard deviation (0 when it is 0)."""
    scaled, _ = scaled_vectors(sessions(spark, data_dir))
    arr = as_array("scaled")
    return scaled.select("Location", *[arr[i].alias(c) for i, c in enumerate(FEATURES)])


SESSION_STANDARD_SCALE_SQL = "SELECT Location, " + ", ".join(
    f"coalesce({c} / nullif((SELECT stddev_samp({c}) FROM net_sessions), 0), 0.0) AS {c}" for c in FEATURES
) + " FROM net_sessions"


def _squared_distance(centre: list[Column]) -> Column:
    return reduce(lambda a, b: a + b,
                  [(F.col(c).cast("double") - v) * (F.col(c).cast("double") - v) for c, v in zip(FEATURES, centre)])


def session_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost against two fixed centres: the mean feature vectors of rows with
    and without the Kali trace; each row goes to the nearer (ties to 0)."""
    rows = sessions(spark, data_dir)
    means = rows.agg(*[F.avg(F.when(F.col("Kali_Trace_Used") == k, F.col(c))).alias(f"c{k}_{c}")
                       for k in (0, 1) for c in FEATURES])
    centres = means.select(F.struct(*means.columns).alias("m")).scalar()
    d0 = _squared_distance([centres[f"c0_{c}"] for c in FEATURES])
    d1 = _squared_distance([centres[f"c1_{c}"] for c in FEATURES])
    assigned = rows.select(F.when(d1 < d0, 1).otherwise(0).alias("centre"), F.least(d0, d1).alias("d"))
    return assigned.groupBy("centre").agg(F.count(F.lit(1)).alias("size"), F.sum("d").alias("cost"))


SESSION_KMEANS_COST_SQL = """
WITH m AS (SELECT """ + ", ".join(
    f"avg({c}) FILTER (WHERE Kali_Trace_Used = {k}) AS c{k}_{c}" for k in (0, 1) for c in FEATURES) + """
           FROM net_sessions),
d AS (SELECT """ + " + ".join(f"({c} - c0_{c})^2" for c in FEATURES) + " AS d0, " + " + ".join(
    f"({c} - c1_{c})^2" for c in FEATURES) + """ AS d1 FROM net_sessions, m)
SELECT CAST(CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS INTEGER) AS centre, count(*) AS size, sum(least(d0, d1)) AS cost
FROM d GROUP BY 1
"""


def _clusters(spark: SparkSession, scaled: DataFrame, k: int, seed: int):
    """Fit k-means on the scaled vectors and number its clusters by their
    centres in ascending order of the coordinates.  Returns
    (assigned rows with `cluster` and `d2`, centres as a small DataFrame)."""
    model = KMeans(featuresCol="scaled", k=k, seed=seed, maxIter=50, tol=1e-6).fit(scaled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    renumber = {old: new for new, old in enumerate(order)}
    # k rows: the fitted model itself, not data.
    centre_rows = spark.createDataFrame(
        [(renumber[i], centres[i]) for i in range(len(centres))], "cluster int, centre array<double>")
    mapping = F.create_map(*[F.lit(x) for old, new in renumber.items() for x in (old, new)])
    assigned = (model.transform(scaled)
                .withColumn("cluster", mapping[F.col("prediction")].cast("int"))
                .join(F.broadcast(centre_rows), "cluster")
                .withColumn("d2", F.aggregate(
                    F.zip_with(as_array("scaled"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda acc, x: acc + x)))
    return assigned, centre_rows


def session_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 10) -> DataFrame:
    """Three k-means segments of the scaled features: size and centre in
    original units, clusters numbered by ascending centre coordinates."""
    scaled, stds = scaled_vectors(sessions(spark, data_dir))
    assigned, centres = _clusters(spark, scaled, k, seed)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (sizes.join(F.broadcast(centres), "cluster")
            .select("cluster", "size", *[(F.col("centre")[i] * stds[i]).alias(c) for i, c in enumerate(FEATURES)]))


def session_compare_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3),
                      seed: int = 10) -> DataFrame:
    """Cluster sizes and total cost for each k, on the same scaled features."""
    scaled, _ = scaled_vectors(sessions(spark, data_dir))
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    # One independent fit per k, run side by side.
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        fits = list(pool.map(lambda k: _clusters(spark, scaled, k, seed), ks))
    parts = []
    for k, (assigned, _) in zip(ks, fits):
        per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("cost_part"))
        parts.append(per.select(F.lit(k).alias("k"), "cluster", "size",
                                assigned.agg(F.sum("d2")).scalar().alias("cost")))
    # Every model is fitted; the result recomputes its rows from the source.
    scaled.unpersist()
    return reduce(DataFrame.unionByName, parts)


def session_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 10) -> DataFrame:
    """Every session with its k-means cluster, numbered as in
    `session_segments`, and its distance from the cluster's centre in scaled
    space: the far ones are unusual."""
    rows = sessions(spark, data_dir)
    assigned, _ = _clusters(spark, scaled_vectors(rows)[0], k, seed)
    return assigned.select(*rows.columns, "cluster", F.sqrt("d2").alias("distance"))
