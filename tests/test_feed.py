import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import feed as P
from quarry.streaming import feed

from .oracle import assert_same, duck_connection


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_jobs_match_batch_answers(spark, data_root, which):
    d = os.path.join(data_root, which)
    assert_same(P.feed_text_relay(spark, d), P.FEED_TEXT_RELAY_SQL, d)
    assert_same(P.feed_bad_records(spark, d), P.FEED_BAD_RECORDS_SQL, d)
    assert_same(P.feed_parsed(spark, d), P.FEED_PARSED_SQL, d)
    assert_same(P.feed_keyword_filter(spark, d), P.FEED_KEYWORD_FILTER_SQL, d)
    assert_same(P.feed_unique_messages(spark, d), P.FEED_UNIQUE_MESSAGES_SQL, d)
    assert_same(P.feed_keyword_hourly(spark, d), P.FEED_KEYWORD_HOURLY_SQL, d)
    assert_same(P.feed_lateness(spark, d), P.FEED_LATENESS_SQL, d)


def test_output_types(spark, sf_small):
    assert dict(P.feed_lateness(spark, sf_small).dtypes)["hour_start"] == "timestamp_ntz"
    assert dict(P.feed_keyword_hourly(spark, sf_small).dtypes)["hour_start"] == "timestamp_ntz"
    assert P.feed_parsed(spark, sf_small).columns == ["seq", "received_at", "id", "created_at", "handle",
                                                      "followers", "lang", "text"]


def test_daily_authors_within_bounds(spark, sf_small):
    got = {r.day: r.approx_authors for r in P.feed_daily_authors_approx(spark, sf_small).collect()}
    exact = dict(duck_connection(sf_small).execute(f"""
        SELECT CAST(created_at AS DATE), count(DISTINCT handle) FROM ({P.FEED_PARSED_SQL})
        WHERE created_at IS NOT NULL AND handle IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (5 if n < 100 else 0.05 * n)


def _feed_rows(spark):
    # Made-up feed messages: good ones, a redelivered copy, a cut-short
    # payload, a non-object and a message whose text is not a string.
    rows = [
        (1, "2024-03-01 00:00:05", '{"id": 1, "created_at": "2024-03-01T00:00:00Z", "text": "Spark \\u00e9t\\u00e9 #DATA"}'),
        (2, "2024-03-01 00:01:00", '{"id": 2, "created_at": "2024-03-01T00:00:30Z", "text": "sparkle dataset"}'),
        (3, "2024-03-01 00:02:00", '{"id": 1, "created_at": "2024-03-01T00:00:00Z", "text": "Spark \\u00e9t\\u00e9 #DATA"}'),
        (4, "2024-03-01 00:03:00", '{"id": 3, "created_at": "2024-03-01T00:0'),
        (5, "2024-03-01 00:04:00", '[]'),
        (6, "2024-03-01 00:05:00", '{"id": 4, "created_at": "2024-03-01T00:04:00Z", "text": 7}'),
        (7, "2024-03-01 02:00:00", '{"id": 5, "created_at": "2024-03-01T00:30:00Z", "text": "python_stream PYTHON"}'),
    ]
    return (spark.createDataFrame(rows, "seq long, received_at string, payload string")
            .withColumn("received_at", F.col("received_at").cast("timestamp_ntz")))


def test_restart_adds_no_duplicates(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    rows = _feed_rows(spark)
    rows.filter("seq <= 3").coalesce(1).write.parquet(os.path.join(src, "a"))
    def stream():
        return feed.feed_stream(spark, src + "/*", "*.parquet", max_files_per_trigger=1)
    feed.relay_texts(stream(), out)
    first = sorted(tuple(r) for r in feed.relayed_texts(spark, out).collect())
    assert first == [(1, "Spark été #DATA"), (2, "sparkle dataset"), (3, "Spark été #DATA")]
    # Restart on the same checkpoint with nothing new, then with one more file.
    feed.relay_texts(stream(), out)
    rows.filter("seq > 3").coalesce(1).write.parquet(os.path.join(src, "b"))
    feed.relay_texts(stream(), out)
    texts = sorted(tuple(r) for r in feed.relayed_texts(spark, out).collect())
    assert texts == first + [(7, "python_stream PYTHON")]
    rejects = {r.seq: r.reason for r in feed.rejected_rows(spark, out).collect()}
    assert rejects == {4: "malformed", 5: "malformed", 6: "no_text"}


def test_replayed_batch_is_written_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    _feed_rows(spark).coalesce(1).write.parquet(os.path.join(src, "a"))
    feed.relay_texts(feed.feed_stream(spark, src + "/*"), out)
    # Forget that batch 0 was committed, as if the job died right after
    # writing its output: the restart replays batch 0.
    commits = os.path.join(out, "_checkpoint", "commits")
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    feed.relay_texts(feed.feed_stream(spark, src + "/*"), out)
    assert feed.relayed_texts(spark, out).count() == 4


def test_replay_beside_a_half_written_attempt(spark, scratch_dir):
    """The first attempt left one of its rows and no success marker."""
    out, rows = os.path.join(scratch_dir, "out"), spark.range(4)
    rows.filter("id < 1").write.parquet(f"{out}/batch_id=0/attempt=1")
    os.remove(f"{out}/batch_id=0/attempt=1/_SUCCESS")
    feed.write_once(rows, out, 0)
    feed.write_once(rows, out, 0)
    assert sorted(r.id for r in feed.read_batches(spark, out, "id BIGINT").collect()) == [0, 1, 2, 3]


def test_dedup_and_keywords_across_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    rows = _feed_rows(spark)
    for i, (lo, hi) in enumerate([(1, 2), (3, 5), (6, 7)]):
        rows.filter(f"seq BETWEEN {lo} AND {hi}").coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    feed.deduplicate(feed.feed_stream(spark, src + "/*", max_files_per_trigger=1), out)
    unique = {r.id: r.seq for r in feed.unique_messages(spark, out).collect()}
    assert unique == {1: 1, 2: 2, 4: 6, 5: 7}
    hourly = sorted((str(r.hour_start), r.keyword, r.n) for r in feed.hourly_keyword_counts(spark, out).collect())
    assert hourly == [("2024-03-01 00:00:00", "data", 1), ("2024-03-01 00:00:00", "python", 1),
                      ("2024-03-01 00:00:00", "spark", 1)]


def test_live_hours_equal_final_counts_of_closed_hours(spark, sf_small):
    live = {(str(r.hour_start), r.keyword): r.n for r in P.feed_keyword_hourly_closed(spark, sf_small).collect()}
    final = {(str(r.hour_start), r.keyword): r.n for r in P.feed_keyword_hourly(spark, sf_small).collect()}
    assert live and set(live) <= set(final)
    assert all(final[k] == n for k, n in live.items())
    latest = max(r.created_at for r in P.feed_parsed(spark, sf_small).collect() if r.created_at is not None)
    import datetime as dt
    closed = latest - dt.timedelta(hours=8)
    assert all(k in live for k in final if dt.datetime.fromisoformat(k[0]) < closed)


def test_delays_ignore_the_session_time_zone(spark):
    from quarry.functions.scalar import wall_micros
    # Made-up times on both sides of a daylight-saving change in New York.
    df = spark.createDataFrame([("2024-03-10 01:59:59.250000", "2024-03-10 03:00:00.500000")], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select((wall_micros("b") - wall_micros("a")).alias("d"),
                        feed.as_wall_time(feed.as_instant(F.col("a"))).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == 3_601_250_000 and str(row.back) == "2024-03-10 01:59:59.250000"


def test_many_batches_give_the_same_final_state(spark, sf_small, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    table = spark.read.parquet(os.path.join(sf_small, "feed_messages.parquet"))
    bounds = list(table.selectExpr("percentile(seq, array(0.25, 0.5, 0.75))").first()[0])
    edges = [float("-inf")] + bounds + [float("inf")]
    for i in range(4):
        (table.filter((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1])).coalesce(1)
              .write.parquet(os.path.join(src, f"part{i}")))

    def stream():
        return feed.feed_stream(spark, src + "/*", max_files_per_trigger=1)

    out = os.path.join(scratch_dir, "out")
    feed.relay_texts(stream(), out + "/relay")
    assert_same(feed.relayed_texts(spark, out + "/relay"), P.FEED_TEXT_RELAY_SQL, sf_small)
    assert_same(feed.rejected_rows(spark, out + "/relay"), P.FEED_BAD_RECORDS_SQL, sf_small)
    feed.deduplicate(stream(), out + "/unique")
    assert_same(feed.unique_messages(spark, out + "/unique"), P.FEED_UNIQUE_MESSAGES_SQL, sf_small)
    assert_same(feed.hourly_keyword_counts(spark, out + "/unique"), P.FEED_KEYWORD_HOURLY_SQL, sf_small)
    feed.measure_lateness(stream(), out + "/late")
    assert_same(feed.lateness(spark, out + "/late"), P.FEED_LATENESS_SQL, sf_small)
    feed.sketch_daily_authors(stream(), out + "/authors")
    one_batch = {r.day: r.approx_authors for r in P.feed_daily_authors_approx(spark, sf_small).collect()}
    many = {r.day: r.approx_authors for r in feed.daily_authors(spark, out + "/authors").collect()}
    assert many == one_batch
