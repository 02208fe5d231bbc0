"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is
    named by its smallest node.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so a chain is labelled in about the logarithm of its
    length.  Every pass is written as a reliable checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        low = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        far = labels.select(F.col("node").alias("of"), F.col("label").alias("far"))
        labels = (low.join(far, low.label == far.of, "left")
                     .select("node", "old", F.least("label", "far").alias("label")).checkpoint())
        if not labels.filter("old <> label").limit(1).count():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
