"""Per-row results of models and windows, against independent calculations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import feed, prices, sessions, shop, sms
from quarry.session import table
from tests.oracle import assert_same
from tests.test_sms import with_stop_words


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_price_moving_average(spark, folder):
    assert_same(prices.price_moving_average(spark, folder), prices.PRICE_MOVING_AVERAGE_SQL, folder)


def test_sms_term_weights(spark, folder):
    assert_same(sms.sms_term_weights(spark, folder), with_stop_words(spark, sms.SMS_TERM_WEIGHTS_SQL), folder)


def test_vocabulary_size_keeps_the_most_frequent_terms(spark, sf_tiny):
    top = {r.term for r in sms.sms_vocabulary(spark, sf_tiny).filter("n_docs >= 2").orderBy("term_index").limit(5).collect()}
    rows = sms.sms_term_weights(spark, sf_tiny, vocab_size=5)
    assert {r.t for r in rows.select(F.explode("terms").alias("t")).distinct().collect()} == top
    assert rows.count() == sms.messages(spark, sf_tiny).count()


def test_spend_forecast_equals_least_squares(spark, folder):
    got = {(r.Email, r.is_new): r for r in shop.spend_forecast(spark, folder).collect()}
    old = shop.usable_customers(spark, folder).toPandas()
    x = np.column_stack([old[shop.USAGE], np.ones(len(old))])
    weights = np.linalg.lstsq(x, old[shop.LABEL], rcond=None)[0]
    new = table(spark, folder, "shop_signups").dropDuplicates(["Email"]).dropna(subset=shop.USAGE).toPandas()
    for rows, is_new in ((old, False), (new, True)):
        want = np.column_stack([rows[shop.USAGE], np.ones(len(rows))]) @ weights
        for email, value in zip(rows["Email"], want):
            assert math.isclose(got[email, is_new].prediction, value, rel_tol=1e-6)
            assert (got[email, is_new].residual is None) == is_new
    assert sum(is_new for _, is_new in got) == len(new)


def test_session_clusters_match_their_segments(spark, sf_small):
    rows = sessions.session_clusters(spark, sf_small)
    sizes = {r.cluster: r["count"] for r in rows.groupBy("cluster").count().collect()}
    assert sizes == {r.cluster: r.size for r in sessions.session_segments(spark, sf_small).select("cluster", "size").collect()}
    cost = sessions.session_compare_k(spark, sf_small, ks=(3,)).first().cost
    assert math.isclose(rows.agg(F.sum(F.col("distance") ** 2)).first()[0], cost, rel_tol=1e-6)


def test_trending_tags(spark, folder):
    assert_same(feed.feed_trending_tags(spark, folder), feed.FEED_TRENDING_TAGS_SQL, folder)


def test_spam_filter_sums_term_odds(spark, sf_tiny):
    logs, prior = {}, {}
    for r in sms.spam_term_log_probs(spark, sf_tiny).collect():
        logs[r["class"], r.term], prior[r["class"]] = r.log_prob, r.log_prior
    got = {r.seq: r for r in feed.feed_spam_filter(spark, sf_tiny).collect()}
    texts = sms.kept_tokens(feed.feed_text_relay(spark, sf_tiny)).collect()
    assert len(got) == len(texts) > 0
    for r in texts:
        want = prior["spam"] - prior["ham"] + sum(logs["spam", t] - logs["ham", t] for t in r.kept if ("spam", t) in logs)
        assert math.isclose(got[r.seq].spam_log_odds, want, rel_tol=1e-9, abs_tol=1e-9) and got[r.seq].is_spam == (want > 0)
