import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import fingerprints, sharding

from .rows import SCHEMA, documents, odd_texts, sentence


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_fingerprints_estimate_jaccard(spark):
    texts = [t or "" for t in odd_texts()]
    got = {r.doc_id: r for r in fingerprints.with_edits(documents(spark)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        after, k = texts[(i + 1) % len(texts)], len(t) // 4
        edited = t[:len(t) - k] + after[:k]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, value in ((edited, got[i].near_edited), (after, got[i].near_next)):
            a, b = shingles(t), shingles(other)
            true = len(a & b) / len(a | b) if a or b else 1.0
            assert abs(value - true) < 0.2 and (a != b or value == 1.0)
    assert len({got[i].fingerprint for i, t in enumerate(texts) if t == texts[6]}) == 1


def test_fingerprint_plan_stays_in_the_jvm(spark):
    plan = fingerprints.with_edits(documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_shards_are_balanced_and_numbered(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = sharding.shard_documents(docs, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == docs.count() and list(sizes.index) == list(range(8)) and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(one.slot) == list(range(len(one))) for _, one in rows.groupby("shard"))


def test_shards_of_odd_documents(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in sharding.shard_documents(documents(spark), 3).collect()}
    assert all(rows[i].size == len((t or "").encode()) + 16 and rows[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(texts))
    assert {r.shard for r in rows.values()} <= {0, 1, 2}
    same = sharding.shard_documents(documents(spark, ["equal words"] * 300), 3).toPandas()
    assert np.ptp(same.groupby("shard")["size"].sum()) <= 0.1 * same["size"].sum() and same.shard.nunique() == 3


def test_equal_texts_share_a_shard(spark):
    """Copies differ in language and every other column; one group is a third of a shard."""
    import random
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(20, 60)) for _ in range(900)] + [t for k in range(8) for t in [sentence(rng, 30)] * (4 + 5 * k)]
    rng.shuffle(texts)
    rows = spark.createDataFrame([(i, t, ["en", "de", None, "zh"][i % 4]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = sharding.shard_documents(rows, 8).toPandas()
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.3 * sizes.min()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fingerprints.with_edits(none).count() == 0 and sharding.shard_documents(none, 4).count() == 0


@pytest.mark.parametrize("borders,most", [(4, 240), (1024, 20)])
def test_next_documents_with_ids_far_apart(spark, monkeypatch, borders, most):
    """Ids over the whole range of 64 bits, most of them close together: no block holds more than its share between two borders."""
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 10)
    monkeypatch.setattr(fingerprints, "BORDERS", borders)
    ids = [-2**63, *range(1000, 1600), *range(10**12, 10**12 + 9000, 30), 2**63 - 1]
    docs = spark.createDataFrame([(i, f"t{i}") for i in reversed(ids)] + [(None, "none")], "doc_id long, text string")
    rows, order = fingerprints.with_next(docs)
    got = rows.withColumn("next", F.lead("text").over(order)).filter("not echo").collect()
    names = ["none", *[f"t{i}" for i in ids]]
    assert {r.text: r.next for r in got} == dict(zip(names, names[1:] + names[:1]))
    assert rows.groupBy("block").count().agg(F.max("count")).first()[0] <= most
