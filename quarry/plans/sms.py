"""Short-message jobs: tokens, stop words, vocabularies, hashed counts,
keyword flags, class encodings and the spam classifier.

Input columns: class (`ham` / `spam`), text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import char_length, contains_ignore_case, count_ignore_case, split_words
from quarry.functions.text import whitespace_tokens, word_char_tokens
from quarry.operators import bayes, metrics
from quarry.operators import text as textops
from quarry.operators.split import side_by_key
from quarry.session import table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sms_messages")


def sms_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and mean length in characters per class."""
    return messages(spark, data_dir).groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.avg(char_length("text")).alias("mean_length"))


SMS_LENGTH_BY_CLASS_SQL = "SELECT class, count(*) AS n, avg(length(text)) AS mean_length FROM sms_messages GROUP BY 1"


def sms_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens, whitespace words and word-character tokens."""
    return messages(spark, data_dir).select(
        "class", "text", whitespace_tokens("text").alias("tokens"),
        F.size(whitespace_tokens("text")).alias("n_tokens"),
        split_words("text").alias("words"), word_char_tokens("text").alias("regex_tokens"))


_WS = "[ \\t\\n\\x0b\\f\\r]"
_TOKENS_SQL = (f"CASE WHEN lower(text) = '' THEN [''] "
               f"WHEN regexp_replace(lower(text), '{_WS}+$', '') = '' THEN []::VARCHAR[] "
               f"ELSE regexp_split_to_array(regexp_replace(lower(text), '{_WS}+$', ''), '{_WS}') END")

SMS_TOKENS_SQL = f"""
SELECT class, text, {_TOKENS_SQL} AS tokens, CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens,
       regexp_extract_all(text, '[^ \\t\\n\\x0b\\f\\r]+') AS words,
       regexp_extract_all(lower(text), '[a-zA-Z0-9_]+') AS regex_tokens
FROM sms_messages
"""


def kept_tokens(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds `tokens` (whitespace tokens) and `kept` (without stop words)."""
    return textops.remove_stop_words(df.withColumn("tokens", whitespace_tokens(text)), "tokens", "kept")


def sms_stop_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, and their bigrams."""
    kept = kept_tokens(messages(spark, data_dir))
    return textops.bigrams(kept, "kept", "bigrams").select("text", "kept", "bigrams")


# The comparison SQL below takes the stop-word list as the text `{stop_words}`,
# which the caller replaces by a SQL list of lower-case words.
_KEPT_SQL = f"list_filter({_TOKENS_SQL}, lambda t: NOT list_contains({{stop_words}}, lower(t)))"

SMS_STOP_WORDS_REMOVED_SQL = f"""
SELECT text, {_KEPT_SQL} AS kept,
       CASE WHEN len({_KEPT_SQL}) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len({_KEPT_SQL})), lambda i: {_KEPT_SQL}[i] || ' ' || {_KEPT_SQL}[i + 1]) END
       AS bigrams
FROM sms_messages
"""


def sms_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms with document and total counts, idf and frequency index."""
    return textops.vocabulary(kept_tokens(messages(spark, data_dir)), "kept").select(
        "term", "n_docs", "n_total", "idf", "term_index")


SMS_VOCABULARY_SQL = f"""
WITH k AS (SELECT row_number() OVER () AS rid, {_KEPT_SQL} AS kept FROM sms_messages),
t AS (SELECT rid, unnest(kept) AS term FROM k),
s AS (SELECT term, count(DISTINCT rid) AS n_docs, count(*) AS n_total FROM t GROUP BY term)
SELECT term, n_docs, n_total, ln(((SELECT count(*) FROM sms_messages) + 1.0) / (n_docs + 1)) AS idf,
       CAST(row_number() OVER (ORDER BY n_total DESC, term) - 1 AS INTEGER) AS term_index
FROM s
"""


def sms_term_weights(spark: SparkSession, data_dir: str, min_docs: int = 2, vocab_size: int = 1 << 18) -> DataFrame:
    """Each message as counted and tf-idf-weighted terms of a vocabulary
    learned from all messages."""
    rows = textops.term_weights(kept_tokens(messages(spark, data_dir)), "text", "kept", min_docs, vocab_size)
    return rows.select("class", "text", "terms", "counts", "weights")


SMS_TERM_WEIGHTS_SQL = f"""
WITH k AS (SELECT row_number() OVER () AS rid, class, text, {_KEPT_SQL} AS kept FROM sms_messages),
t AS (SELECT rid, unnest(kept) AS term FROM k),
v AS (SELECT term, ln(((SELECT count(*) FROM k) + 1.0) / (count(DISTINCT rid) + 1)) AS idf FROM t GROUP BY term
      HAVING count(DISTINCT rid) >= 2 ORDER BY count(*) DESC, term LIMIT 262144),
c AS (SELECT rid, term, CAST(count(*) AS INTEGER) AS n, count(*) * any_value(idf) AS w FROM t JOIN v USING (term) GROUP BY rid, term),
l AS (SELECT rid, list(term ORDER BY term) AS terms, list(n ORDER BY term) AS counts, list(w ORDER BY term) AS weights FROM c GROUP BY rid)
SELECT class, text, coalesce(terms, []) AS terms, coalesce(counts, []) AS counts, coalesce(weights, []) AS weights
FROM k LEFT JOIN l USING (rid)
"""


def sms_hashed_term_counts(spark: SparkSession, data_dir: str, num_slots: int = 1 << 18) -> DataFrame:
    """Whitespace-token occurrences per hashed slot of 262,144."""
    tokens = messages(spark, data_dir).select(whitespace_tokens("text").alias("tokens"))
    return textops.hashed_term_counts(tokens, "tokens", num_slots)


def sms_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each message contains `free`, and how often `win` occurs."""
    return messages(spark, data_dir).select(
        "class", "text", contains_ignore_case("text", "free").alias("has_free"),
        count_ignore_case("text", "win").alias("n_win"))


SMS_KEYWORD_FLAGS_SQL = """
SELECT class, text, contains(lower(text), 'free') AS has_free,
       CAST((length(lower(text)) - length(replace(lower(text), 'win', ''))) / 3 AS INTEGER) AS n_win
FROM sms_messages
"""


def sms_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes indexed by falling frequency, with one-hot lists that drop the
    last class.  The window sees one row per class."""
    counts = messages(spark, data_dir).groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("index", (F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("class").asc())) - 1).cast("double"))
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    ranked = ranked.withColumn("_k", k)
    slots = F.sequence(F.lit(0), F.col("_k") - 2)
    one_hot = F.when(F.col("_k") > 1, F.transform(slots, lambda i: F.when(i == F.col("index"), 1.0).otherwise(0.0))) \
               .otherwise(F.array().cast("array<double>"))
    return ranked.withColumn("one_hot", one_hot).drop("_k")


SMS_CLASS_INDEX_SQL = """
WITH c AS (SELECT class, count(*) AS n,
                  (row_number() OVER (ORDER BY count(*) DESC, class) - 1)::DOUBLE AS index
           FROM sms_messages GROUP BY class)
SELECT class, n, index,
       list_transform(range((SELECT count(*) FROM c) - 1), lambda i: CASE WHEN i = index THEN 1.0 ELSE 0.0 END) AS one_hot
FROM c
"""


def spam_term_log_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-Bayes class log priors and per-term log probabilities, all messages."""
    return textops.naive_bayes_log_probs(kept_tokens(messages(spark, data_dir)), "class", "kept")


SPAM_TERM_LOG_PROBS_SQL = f"""
WITH k AS (SELECT class, {_KEPT_SQL} AS kept FROM sms_messages),
t AS (SELECT class, unnest(kept) AS term FROM k),
ct AS (SELECT class, term, count(*) AS c FROM t GROUP BY ALL),
cls AS (SELECT class, count(*) AS n_c FROM sms_messages GROUP BY class),
tot AS (SELECT class, sum(c) AS total_c FROM ct GROUP BY class),
v AS (SELECT count(DISTINCT term) AS V FROM ct),
terms AS (SELECT DISTINCT term FROM ct)
SELECT cls.class, terms.term,
       ln((n_c + 1.0) / ((SELECT count(*) FROM sms_messages) + (SELECT count(*) FROM cls))) AS log_prior,
       ln((coalesce(ct.c, 0) + 1.0) / (coalesce(tot.total_c, 0) + (SELECT V FROM v))) AS log_prob
FROM cls CROSS JOIN terms LEFT JOIN ct ON ct.class = cls.class AND ct.term = terms.term
LEFT JOIN tot ON tot.class = cls.class
"""


def spam_classifier(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                    seed: int = 42) -> DataFrame:
    """Naive Bayes on idf-weighted term counts plus length; held-out accuracy
    and weighted F1.  The split is keyed by the text, and vocabulary, idf
    weights and model are fitted on training rows only.  The model is a set
    of tables (see `operators.bayes`), so the vocabulary is never capped and
    never held by the driver."""
    rows = (kept_tokens(messages(spark, data_dir))
            .withColumn("length", char_length("text").cast("double"))
            .withColumn("label", (F.col("class") == "spam").cast("double"))
            .withColumn("side", side_by_key(["text"], train_share, seed)))
    model = bayes.fit(rows.filter(F.col("side") == "train"), "label", "kept", ["length"])
    test = rows.filter(F.col("side") == "test")
    # Equal texts get equal predictions: score each distinct text once.
    per_text = test.groupBy("text", "label").agg(F.count(F.lit(1)).alias("m"))
    predicted = bayes.predict(model, test, "text", "kept")
    scored = per_text.join(predicted, "text")
    n = rows.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                 F.count_if(F.col("side") == "test").alias("n_test"))
    quality = metrics.classification_quality(scored, "label", "prediction", weight="m")
    return n.select("n_train", "n_test", quality.select("accuracy").scalar().alias("accuracy"),
                    quality.select("weighted_f1").scalar().alias("weighted_f1"))
