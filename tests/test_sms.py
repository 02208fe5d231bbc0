from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators.text import hashed_term_counts, term_statistics
from quarry.plans import sms

from .oracle import assert_same


def with_stop_words(spark, sql: str) -> str:
    """Comparison SQL with MLlib's default English stop words filled in."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return sql.replace("{stop_words}", "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]")


def test_exact_text_tables(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(sms.sms_length_by_class(spark, d), sms.SMS_LENGTH_BY_CLASS_SQL, d)
        assert_same(sms.sms_tokens(spark, d), sms.SMS_TOKENS_SQL, d)
        assert_same(sms.sms_keyword_flags(spark, d), sms.SMS_KEYWORD_FLAGS_SQL, d)
        assert_same(sms.sms_class_index(spark, d), sms.SMS_CLASS_INDEX_SQL, d)


def test_stop_words_and_vocabulary(spark, sf_small):
    assert_same(sms.sms_stop_words_removed(spark, sf_small), with_stop_words(spark, sms.SMS_STOP_WORDS_REMOVED_SQL), sf_small)
    assert_same(sms.sms_vocabulary(spark, sf_small), with_stop_words(spark, sms.SMS_VOCABULARY_SQL), sf_small)


def test_naive_bayes_parameters(spark, sf_small):
    assert_same(sms.spam_term_log_probs(spark, sf_small), with_stop_words(spark, sms.SPAM_TERM_LOG_PROBS_SQL), sf_small)


def test_tokenizer_edges(spark):
    # Leading and inner empty tokens stay, trailing ones go, as Java's split does.
    df = spark.createDataFrame([("A  b ",), ("  x",), ("   ",), ("",), ("Ünï\tCODE",)], "t string")
    got = [r.k for r in df.select(whitespace_tokens("t").alias("k")).collect()]
    assert got == [["a", "", "b"], ["", "", "x"], [], [""], ["ünï", "code"]]


def test_hashed_slots_are_those_of_hashing_tf(spark):
    terms = ["", "a", "ab", "spark", "£50", "ünïcode", "😀x", "a"]
    tf, want = HashingTF(numFeatures=1 << 18), {}
    for term in terms:
        want[tf.indexOf(term)] = want.get(tf.indexOf(term), 0) + 1
    got = hashed_term_counts(spark.createDataFrame([(terms,)], "t array<string>"), "t")
    assert {r.slot: r.n for r in got.collect()} == want


def test_a_very_long_message_is_counted_in_one_pass(spark):
    df = spark.createDataFrame([([f"w{i % 9000}" for i in range(20000)],)], "t array<string>")
    stats = {r.term: (r.n_docs, r.n_total) for r in term_statistics(df, "t").collect()}
    assert len(stats) == 9000 and stats["w0"] == (1, 3) and stats["w8999"] == (1, 2)


def test_hashed_counts_sum_to_token_count(spark, sf_small):
    slots = sms.sms_hashed_term_counts(spark, sf_small)
    total = sms.messages(spark, sf_small).select(F.sum(F.size(whitespace_tokens("text")))).collect()[0][0]
    assert slots.agg(F.sum("n")).collect()[0][0] == total
    assert slots.filter("slot < 0 OR slot >= 262144").count() == 0


def test_spam_classifier_laws(spark, sf_small):
    row = sms.spam_classifier(spark, sf_small).collect()[0]
    ham_share = sms.messages(spark, sf_small).filter("class = 'ham'").count() / sms.messages(spark, sf_small).count()
    assert row.accuracy >= 0.9 and row.weighted_f1 >= 0.9 and row.accuracy > ham_share
