"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a table, which is written
and read again as the input of the next.  All stages but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, jaccard_join, packing, personal_data, quality
from quarry.session import limit_batches, table, work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    limit_batches(spark)
    return quality.keep_good(spark, docs, sf_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of equal texts."""
    limit_batches(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with similar word shingles."""
    limit_batches(spark)
    return jaccard_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces addresses, card and phone numbers by their kind."""
    limit_batches(spark)
    return personal_data.mask_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their place in a training sequence."""
    limit_batches(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`.  Each result is a Parquet table in the
    session's shared folder, so a lost executor repeats one stage at most."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
