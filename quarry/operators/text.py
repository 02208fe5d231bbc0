"""Text operators over token arrays: stop words, n-grams, vocabularies,
hashed term counts and naive-Bayes parameters."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import distributed_rank
from quarry.session import ensure_checkpoint_dir


def remove_stop_words(df: DataFrame, tokens: str, output: str) -> DataFrame:
    """Drop Spark's English stop words from a token array, ignoring case."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=output, caseSensitive=False, locale="en_US")
    return remover.transform(df)


def bigrams(df: DataFrame, tokens: str, output: str, n: int = 2) -> DataFrame:
    """Adjacent token n-grams joined by a space; too few tokens gives []."""
    return NGram(n=n, inputCol=tokens, outputCol=output).transform(df)


def term_occurrences(tokens: str) -> Column:
    """Array of (term, n, docs) whose sums per term give its occurrences and
    the rows that hold it.  Built in one linear pass over the tokens."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    return F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("term"), one.alias("n"), zero.alias("docs"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), zero.alias("n"), one.alias("docs"))))


def term_statistics(df: DataFrame, tokens: str) -> DataFrame:
    """Per distinct term: n_docs (rows containing it) and n_total
    (occurrences)."""
    return (df.select(F.inline(term_occurrences(tokens))).groupBy("term")
              .agg(F.sum("docs").alias("n_docs"), F.sum("n").alias("n_total")))


def vocabulary(df: DataFrame, tokens: str) -> DataFrame:
    """Term statistics plus idf = ln((N+1)/(n_docs+1)) and a 0-based index
    by falling total count, ties by term."""
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    stats = term_statistics(df, tokens).withColumn(
        "idf", F.log((n_rows + 1).cast("double") / (F.col("n_docs") + 1)))
    return distributed_rank(stats, [F.col("n_total").desc(), F.col("term").asc()], "term_index")


def hashed_term_counts(df: DataFrame, tokens: str, num_slots: int = 1 << 18) -> DataFrame:
    """Token occurrences per hashed slot, from `HashingTF` vectors."""
    vectors = HashingTF(numFeatures=num_slots, inputCol=tokens, outputCol="_tf").transform(df)
    sparse = F.unwrap_udt(F.col("_tf"))
    slots = vectors.select(F.inline(F.arrays_zip(sparse["indices"].alias("slot"), sparse["values"].alias("c"))))
    return slots.toDF("slot", "c").groupBy("slot").agg(F.sum("c").cast("long").alias("n"))


def naive_bayes_log_probs(df: DataFrame, label: str, tokens: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive-Bayes parameters in closed form.

    log_prior = ln((n_c + s) / (N + K s)) over K classes, and for every term
    in every class log_prob = ln((count_tc + s) / (total_c + V s)), V the
    number of distinct terms.  The class list (one entry per label) is the
    only thing every term row sees; no join of terms with classes is needed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The counts feed several derivations: compute them once, as a fit does.
    per_class_term = (df.select(F.col(label).alias("class"), F.explode(F.col(tokens)).alias("term"))
                        .groupBy("class", "term").agg(F.count(F.lit(1)).alias("c"))
                        .checkpoint(eager=True))
    docs = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n_c")).checkpoint(eager=True)
    totals = per_class_term.groupBy("class").agg(F.sum("c").alias("total_c"))
    classes = docs.join(totals, "class", "left").na.fill(0, ["total_c"])
    class_list = classes.agg(F.sort_array(F.collect_list(F.struct("class", "n_c", "total_c")))).scalar()
    n_docs = classes.agg(F.sum("n_c")).scalar()
    n_classes = classes.agg(F.count(F.lit(1))).scalar()
    terms = per_class_term.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("class", "c"))).alias("m"))
    n_terms = terms.agg(F.count(F.lit(1))).scalar()
    rows = terms.select("term", "m", F.explode(class_list).alias("k"))
    count = F.coalesce(F.col("m")[F.col("k.class")], F.lit(0))
    return rows.select(
        F.col("k.class").alias("class"), "term",
        F.log((F.col("k.n_c") + smoothing) / (n_docs + n_classes * smoothing)).alias("log_prior"),
        F.log((count + smoothing) / (F.col("k.total_c") + n_terms * smoothing)).alias("log_prob"))


def term_weights(df: DataFrame, text: str, tokens: str, min_docs: int, vocab_size: int) -> DataFrame:
    """Adds to every row the terms of a learned vocabulary that it holds, in
    ascending order, with their counts and tf-idf weights.

    The vocabulary has the terms of at least `min_docs` rows, and of these the
    `vocab_size` most frequent ones.  It stays a table.  Rows with equal `text`
    have equal tokens, so each text is weighted once.
    """
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    known = (term_statistics(df, tokens).filter(F.col("n_docs") >= min_docs)
             .orderBy(F.col("n_total").desc(), "term").limit(vocab_size)
             .select("term", F.log((n_rows + 1).cast("double") / (F.col("n_docs") + 1)).alias("idf")))
    # A digest stands for the text, which would else travel with every term.
    keyed = df.withColumn("_text_id", F.sha2(F.col(text).cast("binary"), 256))
    counts = (keyed.select("_text_id", tokens).dropDuplicates(["_text_id"])
              .select("_text_id", F.explode(tokens).alias("term")).groupBy("_text_id", "term").agg(F.count(F.lit(1)).alias("n")))
    found = counts.join(known, "term").groupBy("_text_id").agg(F.sort_array(F.collect_list(
        F.struct("term", F.col("n").cast("int").alias("count"), (F.col("n") * F.col("idf")).alias("weight")))).alias("_found"))
    none = F.array().cast("array<struct<term: string, count: int, weight: double>>")
    out = keyed.join(found, "_text_id", "left").withColumn("_found", F.coalesce("_found", none))
    return out.select(*df.columns, F.col("_found.term").alias("terms"), F.col("_found.count").alias("counts"),
                      F.col("_found.weight").alias("weights"))
