"""Stream jobs that keep state between batches: sessions, replies, word counts."""

import os

import pytest

from quarry.plans import feed as P
from quarry.streaming import feed

from .oracle import assert_same, duck_connection


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_author_sessions(spark, folder):
    assert_same(P.feed_author_sessions(spark, folder), P.FEED_AUTHOR_SESSIONS_SQL, folder)


def test_quick_replies(spark, folder):
    rows = P.feed_quick_replies(spark, folder)
    assert_same(rows, P.FEED_QUICK_REPLIES_SQL, folder)
    assert rows.limit(1).count() == 1


def check_words(rows, folder, share=0.01):
    exact = {(lang, word): (n, total) for lang, word, n, total in duck_connection(folder).execute(P.FEED_WORD_COUNTS_SQL).fetchall()}
    got = {(r.lang, r.word): r.n for r in rows.collect()}
    for key, n in got.items():
        assert abs(n - exact[key][0]) <= 0.001 * exact[key][1] and exact[key][0] >= 0.9 * share * exact[key][1]
    assert {k for k, (n, total) in exact.items() if n >= share * total} <= set(got)
    assert len(got) > 10


def test_common_words_keep_their_error_bound(spark, folder):
    check_words(P.feed_common_words(spark, folder), folder)


@pytest.fixture(scope="module")
def in_batches(spark, sf_tiny, tmp_path_factory):
    """The feed as five files in order of arrival, one for each micro-batch."""
    src = str(tmp_path_factory.mktemp("feed"))
    rows = spark.read.parquet(os.path.join(sf_tiny, "feed_messages.parquet"))
    first, last = rows.selectExpr("min(seq)", "max(seq)").first()
    step = (last - first) // 5 + 1
    for k in range(5):
        rows.filter(rows.seq.between(first + k * step, first + (k + 1) * step - 1)).coalesce(1).write.parquet(os.path.join(src, str(k)))
    assert spark.read.parquet(src + "/*").count() == rows.count()

    def stream():
        return feed.feed_stream(spark, src + "/*", "*.parquet", max_files_per_trigger=1)
    return stream


def test_sessions_and_words_merge_over_batches(spark, in_batches, sf_tiny, scratch_dir):
    feed.follow_authors(in_batches(), f"{scratch_dir}/a")
    assert feed.read_batches(spark, f"{scratch_dir}/a/sessions", feed.SESSION_SCHEMA, with_batch=True).select("batch_id").distinct().count() == 5
    assert_same(feed.author_sessions(spark, f"{scratch_dir}/a"), P.FEED_AUTHOR_SESSIONS_SQL, sf_tiny)
    feed.sketch_words(in_batches(), f"{scratch_dir}/b")
    check_words(feed.common_words(spark, f"{scratch_dir}/b"), sf_tiny)


def test_replies_meet_over_batches(spark, in_batches, sf_tiny, scratch_dir):
    feed.match_replies(in_batches(), in_batches(), scratch_dir)
    assert_same(feed.quick_replies(spark, scratch_dir), P.FEED_QUICK_REPLIES_SQL, sf_tiny)
