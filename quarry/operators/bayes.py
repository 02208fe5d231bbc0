"""Multinomial naive Bayes on idf-weighted term counts, as DataFrame
aggregations and joins.

Neither the vocabulary nor the model passes through the driver: both are
tables with one row per term (and class), so fitting and scoring scale with
the data.  The model equals MLlib's `CountVectorizer` (all terms, minDF 1) +
`IDF` + `VectorAssembler` (+ extra numeric columns) + `NaiveBayes`
(multinomial): for class c, log prior ln(n_c + a) - ln(N + K a) and per
feature ln(S_cf + a) - ln(sum_f S_cf + a F), where S_cf is the class's summed
feature value and F the number of features.  A class's summed tf-idf for a
term is the term's idf times its occurrences in that class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.text import term_occurrences
from quarry.session import ensure_checkpoint_dir


@dataclass
class WeightedTermModel:
    terms: DataFrame         # term, weights: idf times log_theta for each label
    extra_weights: DataFrame  # label, log prior, one log_theta column per extra feature
    extras: list[str]


def fit(train: DataFrame, label: str, tokens: str, extras: list[str], smoothing: float = 1.0) -> WeightedTermModel:
    """Fit on training rows with a label, a token array and extra numeric
    (non-negative) feature columns.

    Like any model fit this runs now.  One pass over the training rows gives
    two tables, written once as reliable checkpoints: occurrences and
    documents per (label, term), and counts and extra-feature sums per
    label.  Every model table is a small derivation of those two.
    """
    ensure_checkpoint_dir(train.sparkSession)
    a = smoothing
    per_term = (train.select(F.col(label).alias("label"), F.inline(term_occurrences(tokens)))
                     .groupBy("label", "term")
                     .agg(F.sum("n").cast("double").alias("n"), F.sum("docs").alias("docs"))
                     .checkpoint(eager=True))
    per_class = (train.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(F.col(e).cast("double")).alias(f"s_{e}") for e in extras])
        .checkpoint(eager=True))
    totals = per_class.agg(F.struct(F.sum("n_c").alias("n_docs"), F.count(F.lit(1)).alias("n_classes")).alias("t")).scalar()
    idf = (per_term.groupBy("term").agg(F.sum("docs").alias("df"))
                   .select("term", F.log((totals["n_docs"] + 1).cast("double") / (F.col("df") + 1)).alias("idf")))
    weighted = per_term.join(idf, "term").select("label", "term", (F.col("n") * F.col("idf")).alias("s"))
    term_totals = weighted.groupBy("label").agg(F.sum("s").alias("s_terms"))
    classes = per_class.join(term_totals, "label", "left").na.fill(0.0, ["s_terms"])
    n_features = idf.agg(F.count(F.lit(1))).scalar() + len(extras)
    total = reduce(lambda x, y: x + y, [F.col(f"s_{e}") for e in extras], F.col("s_terms"))
    denom = F.log(total + n_features * a)
    extra_weights = classes.select(
        "label", (F.log(F.col("n_c") + a) - F.log(totals["n_docs"] + totals["n_classes"] * a)).alias("log_prior"),
        *[(F.log(F.col(f"s_{e}") + a) - denom).alias(f"theta_{e}") for e in extras])
    # Every term gets a weight in every class; the classes are a short list.
    sums = weighted.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "s"))).alias("m"))
    denominators = classes.select("label", denom.alias("d")).agg(F.collect_list(F.struct("label", "d"))).scalar()
    weights = F.transform("classes", lambda c: F.struct(c["label"].alias("label"), (F.col("idf") * (
        F.log(F.coalesce(F.col("m")[c["label"]], F.lit(0.0)) + a) - c["d"])).alias("weight")))
    terms = idf.join(sums, "term").withColumn("classes", denominators).select("term", weights.alias("weights"))
    return WeightedTermModel(terms, extra_weights, list(extras))


# Tasks that share the texts of a very common term.
SHARES = 16


def predict(model: WeightedTermModel, rows: DataFrame, key: str, tokens: str) -> DataFrame:
    """Predicted label per distinct `key` (rows with equal key must have equal
    tokens and extras).  Terms the model never saw are ignored."""
    docs = rows.select(key, tokens, *model.extras).dropDuplicates([key])
    counts = (docs.select(key, F.explode(tokens).alias("term"))
                  .groupBy(key, "term").agg(F.count(F.lit(1)).alias("c"))
                  .withColumn("share", F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("int")))
    weights = model.terms.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    term_part = (counts.join(weights, ["term", "share"]).select(key, "c", F.inline("weights"))
                       .groupBy(key, "label").agg(F.sum(F.col("c") * F.col("weight")).alias("terms")))
    # One entry per label: each document is scored against every class.
    classes = model.extra_weights.agg(F.collect_list(F.struct(*model.extra_weights.columns))).scalar()
    extra_part: Column = reduce(lambda x, y: x + y,
                                [F.col(e).cast("double") * F.col(f"w.theta_{e}") for e in model.extras], F.lit(0.0))
    base = (docs.select(key, *model.extras, F.explode(classes).alias("w"))
                .select(key, F.col("w.label").alias("label"), (F.col("w.log_prior") + extra_part).alias("base")))
    scores = (base.join(term_part, [key, "label"], "left")
                  .select(key, "label", (F.col("base") + F.coalesce(F.col("terms"), F.lit(0.0))).alias("score")))
    # Highest score wins; at equal scores the smaller label, as MLlib's argmax.
    best = scores.groupBy(key).agg(F.max(F.struct("score", (-F.col("label")).alias("neg"))).alias("b"))
    return best.select(key, (-F.col("b.neg")).alias("prediction"))
