from pyspark.sql import functions as F

from quarry.session import table

from .rows import documents, odd_texts, sentence
from .test_duplicates import brute_components


def test_stages_keep_columns_and_clean_documents(spark, sf_tiny):
    import corpus_pipeline

    docs = table(spark, sf_tiny, "documents")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, left, sf_tiny)
        assert out.columns == docs.columns and 0.5 * left.count() < out.count() <= left.count(), name
        left = out.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, left, sf_tiny)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def stored(spark, docs, folder, labels=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_odd_rows_pass_through_all_stages(spark, scratch_dir):
    """Null, empty, repeated and very long texts, repeated rows, and texts whose only row has no id."""
    import random

    import corpus_pipeline

    texts, lone = odd_texts(), sentence(random.Random(8), 30)
    docs = documents(spark, texts)
    extra = docs.filter("doc_id in (0, 3, 6)").union(docs.filter("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(lone)))
    stored(spark, docs.union(extra), scratch_dir)
    packed = corpus_pipeline.run(spark, scratch_dir)
    # Null and empty texts are equal texts; after that one of each group of near copies stays.
    want = {i for i, (n, c) in brute_components(texts).items() if c == i and (n or i in (0, 2))}
    got = packed.filter("piece = 0").collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted(want)
    assert [r.length > 30 for r in got if r.doc_id is None] == [True]


def test_empty_table(spark, scratch_dir):
    import corpus_pipeline

    stored(spark, documents(spark).limit(0), scratch_dir)
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
