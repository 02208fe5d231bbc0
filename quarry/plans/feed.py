"""Message-feed jobs: each runs its Structured Streaming job over the feed
table's folder until everything available is processed, into a fresh folder
under the session's working folder, and returns the job's final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sms
from quarry.session import work_dir
from quarry.streaming import feed

FEED_FILE = "feed_messages.parquet"


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_stream(spark, data_dir, FEED_FILE)


def feed_text_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good message texts as delivered to the relay's JSON sink."""
    out = work_dir(spark, "feed-relay")
    feed.relay_texts(_source(spark, data_dir), out)
    return feed.relayed_texts(spark, out)


def feed_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows rejected as malformed or text-less, with the reason."""
    out = work_dir(spark, "feed-relay")
    feed.relay_texts(_source(spark, data_dir), out)
    return feed.rejected_rows(spark, out)


def feed_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every payload that is a JSON object."""
    out = work_dir(spark, "feed-parsed")
    feed.parse_feed(_source(spark, data_dir), out)
    return feed.parsed_messages(spark, out)


def feed_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages mentioning a tracked keyword, with the keywords matched."""
    out = work_dir(spark, "feed-keywords")
    feed.filter_keywords(_source(spark, data_dir), out)
    return feed.keyword_matches(spark, out)


def feed_unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: its first arrival."""
    out = work_dir(spark, "feed-unique")
    feed.deduplicate(_source(spark, data_dir), out)
    return feed.unique_messages(spark, out)


def feed_keyword_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mentions per creation hour, counted once per message id."""
    out = work_dir(spark, "feed-unique")
    feed.deduplicate(_source(spark, data_dir), out)
    return feed.hourly_keyword_counts(spark, out)


def feed_keyword_hourly_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mentions per creation hour for the hours a seven-hour
    watermark has closed, as a live windowed aggregation emits them."""
    out = work_dir(spark, "feed-live-hours")
    feed.live_hourly_keyword_counts(_source(spark, data_dir), out)
    return feed.closed_hourly_keyword_counts(spark, out)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per hour of receipt: count, largest delay, late count."""
    out = work_dir(spark, "feed-lateness")
    feed.measure_lateness(_source(spark, data_dir), out)
    return feed.lateness(spark, out)


def feed_daily_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct author handles per day of creation."""
    out = work_dir(spark, "feed-authors")
    feed.sketch_daily_authors(_source(spark, data_dir), out)
    return feed.daily_authors(spark, out)


def feed_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags and most mentioned accounts of each day,
    each message counted once however often it is delivered."""
    out = work_dir(spark, "feed-unique")
    feed.deduplicate(_source(spark, data_dir), out)
    return feed.trending_tags(spark, out)


def feed_spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log odds of spam for every good feed message, by the naive-Bayes terms
    learned from the labelled short messages."""
    by_class = sms.spam_term_log_probs(spark, data_dir)
    sign = F.when(F.col("class") == "spam", 1.0).when(F.col("class") == "ham", -1.0)
    odds = by_class.groupBy("term").agg(F.sum(sign * F.col("log_prob")).alias("log_odds"),
                                        F.sum(sign * F.col("log_prior")).alias("prior")).checkpoint()
    first = odds.select("prior").first()
    out = work_dir(spark, "feed-spam")
    feed.filter_spam(_source(spark, data_dir), out, odds.drop("prior"), first.prior if first else 0.0, sms.kept_tokens)
    return feed.spam_scores(spark, out)


def feed_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions of the feed's authors, each ended by a pause of an
    hour; redelivered copies don't count."""
    out = work_dir(spark, "feed-sessions")
    feed.follow_authors(_source(spark, data_dir), out)
    return feed.author_sessions(spark, out)


def feed_common_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words that make up at least 1% of all words of their language, with
    counts from a small sketch."""
    out = work_dir(spark, "feed-words")
    feed.sketch_words(_source(spark, data_dir), out)
    return feed.common_words(spark, out, share)


def feed_quick_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that mention an author within an hour of that author's own
    message, as a live join of the feed with itself finds them."""
    out = work_dir(spark, "feed-replies")
    feed.match_replies(_source(spark, data_dir), _source(spark, data_dir), out)
    return feed.quick_replies(spark, out)


# Expected answers in DuckDB SQL over the stored feed table.  A good payload is one JSON
# object whose text is a JSON string.
_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"
# `f` holds the feed with `j`, the payload where it is valid JSON.
_FEED = "f AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM feed_messages)"
_GOOD = f"({_OBJECT} AND coalesce(json_type(j, '$.text') = 'VARCHAR', false))"
_INT = "('BIGINT', 'UBIGINT')"
_MATCHED = ("list_sort(list_distinct(list_filter(regexp_extract_all(lower(j->>'$.text'), '[\\p{L}\\p{Nd}_]+'), "
            "lambda t: t IN ('spark', 'data', 'python', 'cluster', 'stream'))))")
_CREATED = ("CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND "
            "regexp_matches(j->>'$.created_at', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') "
            "THEN try_strptime(j->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ') END")

FEED_TEXT_RELAY_SQL = f"WITH {_FEED} SELECT seq, j->>'$.text' AS text FROM f WHERE {_GOOD}"

FEED_BAD_RECORDS_SQL = f"""
WITH {_FEED}
SELECT seq, payload, CASE WHEN NOT {_OBJECT} THEN 'malformed' ELSE 'no_text' END AS reason
FROM f WHERE NOT {_GOOD}
"""

FEED_PARSED_SQL = f"""
WITH {_FEED}
SELECT seq, received_at,
       CASE WHEN json_type(j, '$.id') IN {_INT} THEN (j->>'$.id')::BIGINT END AS id,
       {_CREATED} AS created_at,
       CASE WHEN json_type(j, '$.user.handle') = 'VARCHAR' THEN j->>'$.user.handle' END AS handle,
       CASE WHEN json_type(j, '$.user.followers') IN {_INT} THEN (j->>'$.user.followers')::BIGINT END
         AS followers,
       CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END AS lang,
       CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text
FROM f WHERE {_OBJECT}
"""

FEED_KEYWORD_FILTER_SQL = f"""
WITH {_FEED}
SELECT seq, j->>'$.text' AS text, {_MATCHED} AS matched
FROM f WHERE {_GOOD} AND len({_MATCHED}) > 0
"""

_FIRSTS = f"""
SELECT (j->>'$.id')::BIGINT AS id, min(seq) AS seq, arg_min(received_at, seq) AS received_at,
       arg_min(CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END, seq) AS text,
       arg_min({_CREATED}, seq) AS created_at, arg_min({_MATCHED}, seq) AS matched,
       arg_min(CASE WHEN json_type(j, '$.user.handle') = 'VARCHAR' THEN j->>'$.user.handle' END, seq) AS handle,
       arg_min(CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END, seq) AS lang
FROM f WHERE {_OBJECT} AND json_type(j, '$.id') IN {_INT} GROUP BY 1
"""

FEED_UNIQUE_MESSAGES_SQL = f"WITH {_FEED} SELECT id, seq, received_at, text FROM ({_FIRSTS})"

FEED_KEYWORD_HOURLY_SQL = f"""
WITH {_FEED}
SELECT date_trunc('hour', created_at) AS hour_start, keyword, count(*) AS n
FROM (SELECT created_at, unnest(matched) AS keyword FROM ({_FIRSTS})
      WHERE text IS NOT NULL AND created_at IS NOT NULL)
GROUP BY 1, 2
"""

FEED_LATENESS_SQL = f"""
WITH {_FEED}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n, max(d) AS max_delay,
       count(*) FILTER (WHERE d > 60) AS n_late
FROM (SELECT received_at, floor((epoch_us(received_at) - epoch_us({_CREATED})) / 1e6)::BIGINT AS d
      FROM f WHERE {_OBJECT} AND {_CREATED} IS NOT NULL)
GROUP BY 1
"""

FEED_TRENDING_TAGS_SQL = f"""
WITH {_FEED},
t AS (SELECT created_at::DATE AS day, unnest(list_distinct(list_transform(
             regexp_extract_all(lower(text), '(?:^|[^\\p{{L}}\\p{{Nd}}_])([#@][\\p{{L}}\\p{{Nd}}_]+)', 1), lambda x: x))) AS tag
      FROM ({_FIRSTS}) WHERE text IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT day, CASE WHEN tag[1] = '#' THEN 'hashtag' ELSE 'mention' END AS kind, tag[2:] AS tag, count(*) AS n FROM t GROUP BY ALL)
SELECT day, kind, CAST(row_number() OVER (PARTITION BY day, kind ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM c QUALIFY rank <= 10
"""

FEED_AUTHOR_SESSIONS_SQL = f"""
WITH {_FEED}, m AS (SELECT handle, created_at FROM ({_FIRSTS}) WHERE handle IS NOT NULL AND created_at IS NOT NULL),
o AS (SELECT *, coalesce(created_at - lag(created_at) OVER w < INTERVAL 1 HOUR, false) AS goes_on FROM m WINDOW w AS (PARTITION BY handle ORDER BY created_at)),
s AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY handle ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT handle, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_messages FROM s GROUP BY handle, session
"""

FEED_QUICK_REPLIES_SQL = f"""
WITH {_FEED}, m AS (SELECT id, handle, created_at, text FROM ({_FIRSTS}) WHERE created_at IS NOT NULL),
r AS (SELECT id, created_at, unnest(list_distinct(regexp_extract_all(lower(text), '(?:^|[^\\p{{L}}\\p{{Nd}}_])@([\\p{{L}}\\p{{Nd}}_]+)', 1))) AS mentioned
      FROM m WHERE text IS NOT NULL)
SELECT m.id AS message_id, r.id AS reply_id, handle, date_diff('second', m.created_at, r.created_at) AS delay_seconds
FROM m JOIN r ON lower(handle) = mentioned AND m.id <> r.id AND r.created_at BETWEEN m.created_at AND m.created_at + INTERVAL 1 HOUR
"""

# Exact counts, and the share of each word, of which the sketch's counts are estimates.
FEED_WORD_COUNTS_SQL = f"""
WITH {_FEED}, w AS (SELECT lang, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]+')) AS word FROM ({_FIRSTS}) WHERE text IS NOT NULL)
SELECT lang, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY lang) AS n_words FROM w GROUP BY lang, word
"""
