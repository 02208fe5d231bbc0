"""Structured Streaming jobs over a JSON message feed.

The feed is a folder of Parquet files with columns seq (arrival number),
received_at and payload (a JSON object with id, created_at, user.handle,
user.followers, lang and text).  Payloads may be cut short, not objects at
all, lack `text`, or be redelivered copies.

Every job reads the feed with `readStream` and handles each micro-batch in
`foreachBatch`.  A batch's output goes to its own `batch_id=N` folder and is
written once: when the batch is replayed after a restart and its folder is
already committed (`_SUCCESS` present), the write is skipped, so restarting
from the checkpoint never duplicates rows.  Aggregates are stored as
mergeable partial results per batch (counts, maxima, HyperLogLog sketches)
and combined when read, which gives the final state of the stream.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import wall_micros
from quarry.functions.text import unicode_word_tokens
from quarry.operators.temporal import SECOND, joined_sessions

FEED_SCHEMA = "seq BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
# Topic words tracked by the keyword jobs.
KEYWORDS = ("spark", "data", "python", "cluster", "stream")
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
CREATED_AT_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


# ------------------------------------------------------------------ parsing
def _json(payload: Column) -> Column:
    return F.try_parse_json(payload)


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _typed(v: Column, path: str, kinds: list[str], target: str) -> Column:
    return F.when(_kind(v, path).isin(kinds), F.try_variant_get(v, path, target))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds is_object and the typed message fields (null when missing, null
    or of another JSON type): id, created_at (the `...Z` text taken as a
    time without zone), handle, followers, lang, text."""
    v = _json(F.col(payload))
    created = _typed(v, "$.created_at", ["STRING"], "string")
    created_at = F.when(created.rlike(CREATED_AT_FORMAT),
                        F.concat(F.substring(created, 1, 10), F.lit(" "), F.substring(created, 12, 8))
                        .try_cast("timestamp_ntz"))
    return (df.withColumn("_v", v)
              .withColumn("is_object", F.col(payload).rlike(r"^\s*\{") & F.col("_v").isNotNull())
              .withColumn("id", _typed(F.col("_v"), "$.id", INTEGER_TYPES, "bigint"))
              .withColumn("created_at", created_at)
              .withColumn("handle", _typed(F.col("_v"), "$.user.handle", ["STRING"], "string"))
              .withColumn("followers", _typed(F.col("_v"), "$.user.followers", INTEGER_TYPES, "bigint"))
              .withColumn("lang", _typed(F.col("_v"), "$.lang", ["STRING"], "string"))
              .withColumn("text", _typed(F.col("_v"), "$.text", ["STRING"], "string"))
              .drop("_v"))


def reject_reason() -> Column:
    """`malformed` for a payload that is not one JSON object, `no_text` for
    an object whose text is missing, null or not a string; null when good."""
    return (F.when(~F.col("is_object"), F.lit("malformed"))
             .when(F.col("text").isNull(), F.lit("no_text")))


def matched_keywords(text: Column, keywords: tuple[str, ...] = KEYWORDS) -> Column:
    """Distinct tracked keywords among the text's tokens (maximal runs of
    Unicode letters, digits and `_`, lower-cased), in ascending order."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.array_sort(F.array_intersect(unicode_word_tokens(text), wanted))


# -------------------------------------------------------------- stream plumbing
def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream over the Parquet files of `folder` matching
    `file_glob`, oldest files first; `max_files_per_trigger` bounds the size
    of each micro-batch."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(f"{folder}/attempt=*/_SUCCESS")
        return True
    except AnalysisException as error:
        if _is_missing(error):
            return False
        raise


def write_once(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a batch's rows under `<path>/batch_id=<n>` unless that batch is
    already committed there.  Every attempt has a folder of its own, and
    `read_batches` reads the latest one: what an attempt left behind that broke
    off, or that has no success marker, is never read beside its replay."""
    target = f"{path}/batch_id={batch_id}"
    if not _committed(df.sparkSession, target):
        df.write.format(fmt).save(f"{target}/attempt={time.time_ns()}")


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 with_batch: bool = False) -> DataFrame:
    """Every batch written by `write_once`, as one table (empty when the stream
    wrote nothing).  `with_batch` keeps the batch_id."""
    full = schema + ", batch_id BIGINT, attempt BIGINT"
    try:
        df = spark.read.schema(full).format(fmt).load(path)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        df = spark.createDataFrame([], full)
    latest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    df = df.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")
    return df if with_batch else df.drop("batch_id")


def run_until_done(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                   timeout_s: float | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("feed stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


# -------------------------------------------------------------------- jobs
TEXT_SCHEMA = "seq BIGINT, text STRING"
REJECT_SCHEMA = "seq BIGINT, payload STRING, reason STRING"


def relay_texts(stream: DataFrame, out: str) -> None:
    """Deliver each good message's text as one JSON record `{seq, text}` to
    `<out>/texts`, and each bad row with its reason to `<out>/rejects`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payload(batch).withColumn("reason", reject_reason())
        parsed = parsed.persist()
        write_once(parsed.filter(F.col("reason").isNull()).select("seq", "text"),
                   f"{out}/texts", batch_id, fmt="json")
        write_once(parsed.filter(F.col("reason").isNotNull()).select("seq", "payload", "reason"),
                   f"{out}/rejects", batch_id)
        parsed.unpersist()

    run_until_done(stream, handle, f"{out}/_checkpoint")


def relayed_texts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/texts", TEXT_SCHEMA, fmt="json")


def rejected_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejects", REJECT_SCHEMA)


PARSED_SCHEMA = ("seq BIGINT, received_at TIMESTAMP_NTZ, id BIGINT, created_at TIMESTAMP_NTZ, "
                 "handle STRING, followers BIGINT, lang STRING, text STRING")


def parse_feed(stream: DataFrame, out: str) -> None:
    """Typed message fields of every payload that is a JSON object."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_payload(batch).filter("is_object").select(
            "seq", "received_at", "id", "created_at", "handle", "followers", "lang", "text")
        write_once(rows, f"{out}/parsed", batch_id)

    run_until_done(stream, handle, f"{out}/_checkpoint")


def parsed_messages(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/parsed", PARSED_SCHEMA)


MATCH_SCHEMA = "seq BIGINT, text STRING, matched ARRAY<STRING>"


def filter_keywords(stream: DataFrame, out: str, keywords: tuple[str, ...] = KEYWORDS) -> None:
    """Good messages mentioning a tracked keyword as a whole token."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = parse_payload(batch).filter(reject_reason().isNull())
        rows = (good.select("seq", "text", matched_keywords(F.col("text"), keywords).alias("matched"))
                    .filter(F.size("matched") > 0))
        write_once(rows, f"{out}/matches", batch_id)

    run_until_done(stream, handle, f"{out}/_checkpoint")


def keyword_matches(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/matches", MATCH_SCHEMA)


MARK_SCHEMA = "last_received TIMESTAMP_NTZ"
UNIQUE_SCHEMA = ("id BIGINT, seq BIGINT, received_at TIMESTAMP_NTZ, text STRING, created_at TIMESTAMP_NTZ, "
                 "handle STRING, lang STRING")
HOURLY_SCHEMA = "hour_start TIMESTAMP_NTZ, keyword STRING, n BIGINT"


def deduplicate(stream: DataFrame, out: str, copy_window: str = "10 minutes",
                keywords: tuple[str, ...] = KEYWORDS, also: Callable[[DataFrame, int], None] | None = None) -> None:
    """First arrival of each message id, and hourly keyword counts of those
    first arrivals by creation time.  `also` gets each batch's first arrivals
    and its number, for further figures on them.

    Within a batch the smallest seq per id wins.  An id already delivered by
    an earlier batch is dropped.  Copies arrive within `copy_window` of the
    first delivery, so only earlier batches whose latest receipt falls in
    that window before this batch's earliest row are read back; a one-row
    log per batch (`marks`) tells which those are.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_payload(batch).filter(F.col("is_object") & F.col("id").isNotNull())
        first = (parsed.groupBy("id")
                       .agg(F.min_by(F.struct("seq", "received_at", "text", "created_at", "handle", "lang"), F.col("seq")).alias("r"))
                       .select("id", "r.*"))
        span = batch.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"),
                         (F.min("received_at") - F.expr(f"INTERVAL {copy_window}")).alias("horizon")).first()
        fresh = first
        if span.lo is not None:
            marks = read_batches(spark, f"{out}/marks", MARK_SCHEMA, with_batch=True)
            recent = [r.batch_id for r in marks.filter((F.col("batch_id") != batch_id)
                                                       & (F.col("last_received") >= F.lit(span.horizon)))
                                               .select("batch_id").collect()]
            if recent:
                earlier = (spark.read.schema(UNIQUE_SCHEMA).option("basePath", f"{out}/unique")
                           .parquet(*[f"{out}/unique/batch_id={b}" for b in recent])
                           .filter(F.col("received_at") >= F.lit(span.horizon)).select("id"))
                fresh = first.join(earlier, "id", "left_anti")
        fresh = fresh.persist()
        write_once(fresh, f"{out}/unique", batch_id)
        mentions = (fresh.filter(F.col("text").isNotNull() & F.col("created_at").isNotNull())
                         .select(F.date_trunc("hour", "created_at").alias("hour_start"),
                                 F.explode(matched_keywords(F.col("text"), keywords)).alias("keyword")))
        write_once(mentions.groupBy("hour_start", "keyword").agg(F.count(F.lit(1)).alias("n")),
                   f"{out}/hourly", batch_id)
        if also:
            also(fresh, batch_id)
        if span.hi is not None:
            write_once(spark.createDataFrame([(span.hi,)], MARK_SCHEMA), f"{out}/marks", batch_id)
        fresh.unpersist()

    run_until_done(stream, handle, f"{out}/_checkpoint")


def unique_messages(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/unique", UNIQUE_SCHEMA).select("id", "seq", "received_at", "text")


def hourly_keyword_counts(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, f"{out}/hourly", HOURLY_SCHEMA)
            .groupBy("hour_start", "keyword").agg(F.sum("n").alias("n")))


# A sign that starts a word, and the word behind it.
TAG = r"(?<![\p{L}\p{Nd}_])[#@][\p{L}\p{Nd}_]+"


def trending_tags(spark: SparkSession, out: str, top: int = 10) -> DataFrame:
    """The `top` hashtags and mentions of each day of creation among the
    messages that `deduplicate` delivered; a message counts once for a tag."""
    rows = read_batches(spark, f"{out}/unique", UNIQUE_SCHEMA).filter(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TAG), F.lit(0)), F.lower))
    tags = rows.select(F.to_date("created_at").alias("day"), F.explode(found).alias("tag"))
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n")).select(
        "day", F.when(F.startswith("tag", F.lit("#")), "hashtag").otherwise("mention").alias("kind"),
        F.substring("tag", 2, 1 << 30).alias("tag"), "n")
    order = Window.partitionBy("day", "kind").orderBy(F.col("n").desc(), "tag")
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("day", "kind", "rank", "tag", "n")


SESSION_SCHEMA = "handle STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_messages BIGINT"


def follow_authors(stream: DataFrame, out: str, pause: int = 3600 * SECOND) -> None:
    """Activity sessions of each author within every batch.  A late message can
    join two sessions, so `author_sessions` joins those of all batches."""

    def parts(fresh: DataFrame, batch_id: int) -> None:
        known = fresh.filter(F.col("handle").isNotNull() & F.col("created_at").isNotNull())
        each = known.groupBy("handle", "created_at").agg(F.count(F.lit(1)).alias("n_messages"))
        write_once(joined_sessions(each.select("handle", F.col("created_at").alias("session_start"), F.col("created_at").alias("session_end"),
                                               "n_messages"), "handle", pause), f"{out}/sessions", batch_id)

    deduplicate(stream, out, also=parts)


def author_sessions(spark: SparkSession, out: str, pause: int = 3600 * SECOND) -> DataFrame:
    """The sessions so far, those still open included."""
    return joined_sessions(read_batches(spark, f"{out}/sessions", SESSION_SCHEMA), "handle", pause)


# Words that a sketch follows at a time.  Its counts are off by at most 3.5 / 16384
# of all words, however many batches are merged.
FOLLOWED = 10_000
WORDS_SCHEMA = ("lang STRING, n_words BIGINT, sketch STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, "
                "itemDataTypeDDL: STRING>")


def sketch_words(stream: DataFrame, out: str) -> None:
    """Per batch and language: the number of words, and a sketch of the
    frequent ones whose size doesn't follow the vocabulary."""

    def part(fresh: DataFrame, batch_id: int) -> None:
        words = fresh.filter(F.col("text").isNotNull()).select("lang", F.explode(unicode_word_tokens(F.col("text"))).alias("word"))
        write_once(words.groupBy("lang").agg(F.count(F.lit(1)).alias("n_words"),
                                             F.expr(f"approx_top_k_accumulate(word, {FOLLOWED})").alias("sketch")), f"{out}/words", batch_id)

    deduplicate(stream, out, also=part)


def common_words(spark: SparkSession, out: str, share: float = 0.01) -> DataFrame:
    """Words that make up at least `share` of their language, with estimated
    counts.  The limit lies 5% lower, so that no estimate misses such a word."""
    least = 0.95 * share
    merged = read_batches(spark, f"{out}/words", WORDS_SCHEMA).groupBy("lang").agg(
        F.sum("n_words").alias("n_words"), F.expr(f"approx_top_k_combine(sketch, {FOLLOWED})").alias("sketch"))
    return (merged.select("lang", "n_words", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(1 / least) + 1})")).alias("w"))
                  .filter(F.col("w.count") >= least * F.col("n_words")).select("lang", F.col("w.item").alias("word"), F.col("w.count").alias("n")))


REPLY_SCHEMA = "message_id BIGINT, reply_id BIGINT, handle STRING, delay_seconds BIGINT"


def match_replies(stream: DataFrame, mentions: DataFrame, out: str, within: str = "1 hour", lateness: str = "7 hours") -> None:
    """Pairs of a message and one that mentions its author, created at the same
    time or up to `within` later.

    Both arguments are streams over the feed.  Either message of a pair may
    arrive first: each side waits in the join's state until the watermarks show
    that no partner can come any more."""
    def firsts(feed: DataFrame) -> DataFrame:
        known = parse_payload(feed).filter(F.col("is_object") & F.col("id").isNotNull() & F.col("created_at").isNotNull())
        return known.withColumn("created", as_instant(F.col("created_at"))).withWatermark("created", lateness).dropDuplicatesWithinWatermark(["id"])

    written = firsts(stream).filter(F.col("handle").isNotNull()).select(
        F.col("id").alias("message_id"), "handle", F.lower("handle").alias("author"), "created")
    named = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TAG), F.lit(0)), F.lower))
    replies = firsts(mentions).select(F.col("id").alias("reply_id"), F.explode(named).alias("tag"), F.col("created").alias("replied"))
    replies = replies.filter(F.startswith("tag", F.lit("@"))).withColumn("mentioned", F.substring("tag", 2, 1 << 30))
    pairs = written.join(replies, F.expr(f"author = mentioned and replied >= created and replied <= created + interval {within}"))
    found = pairs.filter("message_id <> reply_id").select(
        "message_id", "reply_id", "handle", (F.unix_seconds("replied") - F.unix_seconds("created")).alias("delay_seconds"))
    query = (found.writeStream.outputMode("append").format("parquet").option("path", f"{out}/replies")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quick_replies(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPLY_SCHEMA).parquet(f"{out}/replies")




SPAM_SCHEMA = "seq BIGINT, spam_log_odds DOUBLE, is_spam BOOLEAN"


def filter_spam(stream: DataFrame, out: str, odds: DataFrame, prior: float, tokens: Callable[[DataFrame], DataFrame]) -> None:
    """Log odds of spam for each good message: `prior` plus those of its terms
    in the table `odds` (term, log_odds).  `tokens` adds the column `kept`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = parse_payload(batch).filter(reject_reason().isNull()).select("seq", "text")
        terms = tokens(good.dropDuplicates(["seq"])).select("seq", F.explode("kept").alias("term"))
        known = (terms.groupBy("seq", "term").agg(F.count(F.lit(1)).alias("n")).join(odds, "term")
                      .groupBy("seq").agg(F.sum(F.col("n") * F.col("log_odds")).alias("by_terms")))
        scored = good.select("seq").join(known, "seq", "left").select(
            "seq", (F.lit(prior) + F.coalesce("by_terms", F.lit(0.0))).alias("spam_log_odds"))
        write_once(scored.withColumn("is_spam", F.col("spam_log_odds") > 0), f"{out}/spam", batch_id)

    run_until_done(stream, handle, f"{out}/_checkpoint")


def spam_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/spam", SPAM_SCHEMA)


_EPOCH = "1970-01-01 00:00:00"


def as_instant(ntz: Column) -> Column:
    """A zone-less timestamp as the instant with that UTC wall time (event
    times for watermarks must be instants)."""
    return F.timestamp_micros(wall_micros(ntz))


def as_wall_time(instant: Column) -> Column:
    """The UTC wall time of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def live_hourly_keyword_counts(stream: DataFrame, out: str, lateness: str = "7 hours",
                               keywords: tuple[str, ...] = KEYWORDS) -> None:
    """Keyword mentions per creation hour, emitted as each hour closes.

    A watermark of `lateness` on creation time bounds the state: redelivered
    copies are dropped within it (a copy carries its first delivery's
    creation time) and an hour's counts are appended once the watermark
    passes its end, after which no message of that hour can still arrive.
    """
    good = (parse_payload(stream)
            .filter(F.col("is_object") & F.col("id").isNotNull() & F.col("text").isNotNull()
                    & F.col("created_at").isNotNull())
            .withColumn("created", as_instant(F.col("created_at"))))
    firsts = good.withWatermark("created", lateness).dropDuplicatesWithinWatermark(["id"])
    mentions = firsts.select("created", F.explode(matched_keywords(F.col("text"), keywords)).alias("keyword"))
    counts = (mentions.groupBy(F.window("created", "1 hour"), "keyword").count()
              .select(as_wall_time(F.col("window.start")).alias("hour_start"), "keyword", F.col("count").alias("n")))
    query = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/closed_hours")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def closed_hourly_keyword_counts(spark: SparkSession, out: str) -> DataFrame:
    """Hours appended so far by `live_hourly_keyword_counts` (the file sink
    keeps a log, so only committed files are read)."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/closed_hours")


LATENESS_SCHEMA = "hour_start TIMESTAMP_NTZ, n BIGINT, max_delay BIGINT, n_late BIGINT"


def measure_lateness(stream: DataFrame, out: str, late_after_s: int = 60) -> None:
    """Per hour of receipt: messages, largest delay after creation (whole
    seconds, rounded down) and messages later than `late_after_s`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_payload(batch).filter(F.col("is_object") & F.col("created_at").isNotNull())
        delay = F.floor((wall_micros("received_at") - wall_micros("created_at")) / 1_000_000)
        part = (rows.withColumn("delay", delay.cast("long"))
                    .groupBy(F.date_trunc("hour", "received_at").alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("max_delay"),
                         F.count_if(F.col("delay") > late_after_s).alias("n_late")))
        write_once(part, f"{out}/lateness", batch_id)

    run_until_done(stream, handle, f"{out}/_checkpoint")


def lateness(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, f"{out}/lateness", LATENESS_SCHEMA).groupBy("hour_start")
            .agg(F.sum("n").alias("n"), F.max("max_delay").alias("max_delay"), F.sum("n_late").alias("n_late")))


SKETCH_SCHEMA = "day DATE, sketch BINARY"


def sketch_daily_authors(stream: DataFrame, out: str, lg_k: int = 14) -> None:
    """A HyperLogLog sketch of the distinct author handles per creation day
    and batch; sketches of one day merge exactly across batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_payload(batch).filter(F.col("is_object") & F.col("created_at").isNotNull()
                                           & F.col("handle").isNotNull())
        part = rows.groupBy(F.to_date("created_at").alias("day")).agg(
            F.hll_sketch_agg("handle", lg_k).alias("sketch"))
        write_once(part, f"{out}/authors", batch_id)

    run_until_done(stream, handle, f"{out}/_checkpoint")


def daily_authors(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, f"{out}/authors", SKETCH_SCHEMA).groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors")))
