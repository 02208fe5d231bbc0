"""Model-quality metrics as aggregations over scored tables.

All of them aggregate per distinct score or per (label, prediction) pair
first.  Running sums over the distinct scores are sums per range with
offsets, so no step funnels the scores through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals
from quarry.session import ensure_checkpoint_dir

def _per_score(df: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score, written once as a
    reliable checkpoint: the scored rows are read a single time and later
    steps start from the small per-score table."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(score).cast("double").alias("s"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) != 1).alias("neg"))
              .checkpoint(eager=True))


def _running(per_score: DataFrame) -> DataFrame:
    """Cumulative positives (tp) and negatives (fp) at or above each
    distinct score, with the totals P and N, by per-range sums and offsets."""
    run = running_totals(per_score, [F.col("s").desc()], ["pos", "neg"])
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (run.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
               .withColumn("P", totals.select("P").scalar())
               .withColumn("N", totals.select("N").scalar()))


def auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve: the chance a random positive outscores a
    random negative, ties counting half.  One row: auc, n_pos, n_neg."""
    run = _running(_per_score(df, score, label))
    return run.agg(
        F.try_divide(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") * 0.5)),
                     F.first("P").cast("double") * F.first("N")).alias("auc"),
        F.coalesce(F.first("P"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.first("N"), F.lit(0)).cast("long").alias("n_neg"))


def curves(df: DataFrame, score: str, label: str) -> DataFrame:
    """ROC and precision-recall points, one per distinct score threshold
    (predict positive when score >= threshold), plus a starting point with a
    null threshold: fpr = tpr = recall = 0 and the precision of the highest
    threshold."""
    run = _running(_per_score(df, score, label))
    points = run.select(
        F.col("s").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"))
    start = (points.orderBy(F.col("threshold").desc()).limit(1)
                   .select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                           F.lit(0.0).alias("tpr"), F.lit(0.0).alias("recall"), "precision"))
    return start.unionByName(points)


def _pairs(df: DataFrame, label: str, prediction: str, weight: str | None = None) -> DataFrame:
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return (df.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
              .agg(n.alias("count")))


def classification_quality(df: DataFrame, label: str, prediction: str, weight: str | None = None) -> DataFrame:
    """accuracy, weighted F1 (per-class F1 weighted by true class size) and
    hard-label AUC (mean of per-class recall for two classes), in one row.
    With `weight`, each row counts that many times."""
    pairs = _pairs(df, label, prediction, weight)
    # Each (label, prediction) count adds to its label's class and to its
    # prediction's class: one aggregation gives every per-class figure.
    n = F.col("count")
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("y").alias("c"), n.alias("actual"), zero.alias("predicted"),
                 F.when(F.col("y") == F.col("p"), n).otherwise(zero).alias("tp")),
        F.struct(F.col("p").alias("c"), zero.alias("actual"), n.alias("predicted"), zero.alias("tp")))
    per_class = (pairs.select(F.inline(sides)).groupBy("c")
                      .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"),
                           F.sum("tp").alias("tp")))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    total = F.sum("actual")
    return per_class.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("actual") * f1) / total).alias("weighted_f1"),
        F.avg(F.when(F.col("actual") > 0, rec)).alias("auc_hard"))


def regression_quality(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """rmse, mse, mae, r2 and explained variance (mean squared distance of
    the predictions from the mean label) in one pass over the scored rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar"),
                   F.avg((y - p) * (y - p)).alias("mse"), F.avg(F.abs(y - p)).alias("mae"),
                   F.var_pop(y).alias("var_y"), F.avg(p).alias("pbar"), F.avg(p * p).alias("p2"))
    ev: Column = F.col("p2") - 2 * F.col("pbar") * F.col("ybar") + F.col("ybar") * F.col("ybar")
    return stats.select(F.sqrt("mse").alias("rmse"), "mse", "mae",
                        (1 - F.try_divide(F.col("mse"), F.col("var_y"))).alias("r2"),
                        ev.alias("explained_variance"))
