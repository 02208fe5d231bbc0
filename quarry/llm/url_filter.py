"""URL filter: fixed rules, and boosted trees for the URLs that no rule fits.

A rule names a host, which stands for its subdomains too, and the start of a
path; the longest rule that fits decides.  The other URLs are judged by
gradient-boosted trees on lexical features: lengths, depth, share of digits,
entropy of characters, number of parameters, and how common a host suffix is
and how often its labelled URLs are blocked.

The trees learn from labelled URLs.  A caller who has labels passes them as a
column.  Otherwise a host with a word of gambling, pill, adult or advertising
sites in its name is labelled `block`, and any other host `allow`.  Rules are no
labels: they state what a site's owner or a policy wants, not what spam looks
like.

Block rates come from the other half of the pages (by hash of the id), so no
URL sees its own label.  A null URL, or one without `://`, has an empty host and
path and is judged like any other.  If the labelled URLs are all of one verdict,
the others get that one; without labelled URLs, all are allowed.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

# Words in the names of hosts that are rarely worth crawling.
SPAM_WORDS = ("ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "cialis", "escort", "gambling", "jackpot", "loans",
              "lottery", "pharmacy", "pills", "poker", "popup", "porn", "sex", "slots", "tracker", "viagra", "xxx")

FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters",
            "parameter_length", "suffix_pages", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), CAPITALS, SMALL), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    def fits(r: Rule) -> Column:
        return ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered], none)


def named_like_spam(host: Column) -> Column:
    """`block` for a host with a spam word in its name, else `allow`."""
    words = F.array(*[F.lit(w) for w in SPAM_WORDS])
    return F.when(F.arrays_overlap(F.split(host, "[^a-z]+"), words), "block").otherwise("allow")


def lexical(url: Column, host: Column, path: Column) -> list[Column]:
    """Features that need nothing but the URL itself."""
    n = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    chars = F.split(url, "")
    share = F.transform(F.array_distinct(chars), lambda c: (n - F.length(F.replace(url, c))) / n)
    entropy = F.aggregate(share, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    def count(text: Column, sign: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(sign)))
    return [F.length(url).alias("url_length"), F.length(host).alias("host_length"), F.length(path).alias("path_length"),
            count(host, ".").alias("host_depth"), count(path, "/").alias("path_depth"),
            (F.length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("digit_ratio"), entropy.alias("entropy"),
            F.when(query == "", 0).otherwise(count(query, "&") + 1).alias("parameters"), F.length(query).alias("parameter_length")]


def with_suffix_statistics(rows: DataFrame) -> DataFrame:
    """Adds the logarithm of the pages under a host's last three labels and the
    share of blocked ones among those labelled in the other half.  It is smoothed
    towards the share among all pages, which a suffix without labels gets."""
    suffix = F.substring_index("host", ".", -3)
    half = F.pmod(F.xxhash64("page_id"), F.lit(2))
    rows = rows.withColumn("suffix", suffix).withColumn("half", half)
    blocked, known = (F.col("label") == "block"), F.col("label").isNotNull()
    usual = rows.agg(F.avg(blocked.cast("double"))).first()[0] or 0.0
    stats = rows.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_pages"),
        F.array(*[(F.count_if(blocked & (F.col("half") == 1 - h)) + usual) / (F.count_if(known & (F.col("half") == 1 - h)) + 1)
                  for h in (0, 1)]).alias("rates"))
    return rows.join(stats, "suffix").withColumn("suffix_blocked", F.get("rates", F.col("half").cast("int"))).drop("rates", "half", "suffix")


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, label: Column | None = None, max_rows: int = 20_000) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the chance that
    the trees give for `block`.  `label` is `block`, `allow` or null for each
    page.  The trees are trained on at most `max_rows` labelled URLs, picked by
    hash."""
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = url_parts(url)
    label = named_like_spam(parts[0]) if label is None else label
    rows = pages.select("page_id", url.alias("url"), label.alias("label"), *[c.alias(n) for c, n in zip(parts, ("host", "path"))])
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", "fit.verdict", "label", *lexical(F.col("url"), F.col("host"), F.col("path")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_suffix_statistics(rows))
    rows = rows.select("page_id", "host", "path", "rule", "verdict", "label", "features").checkpoint()
    labelled = (rows.filter("label is not null").orderBy(F.xxhash64("page_id"), "page_id", "host", "path").limit(max_rows)
                    .select("features", (F.col("label") == "block").cast("double").alias("label")))
    kinds = [r.label for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        scored = rows.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    else:
        model = GBTClassifier(maxIter=12, maxDepth=4, seed=1).fit(labelled.repartition(4))
        scored = model.transform(rows).withColumn("block_score", F.get(F.unwrap_udt("probability")["values"], F.lit(1)))
    by_trees = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_trees).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge(table(spark, data_dir, "pages"))
