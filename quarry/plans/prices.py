"""Daily price jobs over a `stock_days`-shaped table.

Input columns: ticker, Date, Open, High, Low, Close, Volume, Adj_Close.  A
repeated (ticker, Date) is an exact copy of a delivered row, so jobs that
count days first keep one row per (ticker, Date).  Every job is a single
lazy plan: scalars that feed a later step are joined back as one-row aggregates.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.scalar import fixed_decimals, safe_ratio
from quarry.operators.relational import lookup
from quarry.operators.stats import argmax_rows, pearson, profile_long, profile_text
from quarry.session import table

PRICE_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "Adj_Close"]


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stock_days")


def distinct_days(prices: DataFrame) -> DataFrame:
    """One row per (ticker, Date); repeats of a day are exact copies."""
    return prices.dropDuplicates(["ticker", "Date"])


# ---------------------------------------------------------------- yearly mean
def yearly_mean_close_text(prices: DataFrame) -> DataFrame:
    days = distinct_days(prices.select("ticker", "Date", "Close"))
    return (days.groupBy(F.year("Date").alias("year"))
                .agg(fixed_decimals(F.avg("Close"), 3).alias("mean_close"))
                .orderBy("year"))


def yearly_mean_close_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per calendar year over all tickers, as 3-decimal text."""
    return yearly_mean_close_text(daily_prices(spark, data_dir))


YEARLY_MEAN_CLOSE_SQL = """
SELECT CAST(year(Date) AS INTEGER) AS year, format('{:,.3f}', avg(Close)) AS mean_close
FROM (SELECT DISTINCT ON (ticker, Date) ticker, Date, Close FROM stock_days)
GROUP BY 1 ORDER BY 1
"""


# ------------------------------------------------------------- month of year
def month_of_year_mean(prices: DataFrame, value: str = "Close") -> DataFrame:
    days = distinct_days(prices.select("ticker", "Date", value))
    return (days.groupBy("ticker", F.month("Date").alias("month"))
                .agg(F.avg(value).alias(f"mean_{value.lower()}")))


def month_of_year_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per ticker and month number, across all years."""
    return month_of_year_mean(daily_prices(spark, data_dir))


MONTH_OF_YEAR_MEAN_CLOSE_SQL = """
SELECT ticker, CAST(month(Date) AS INTEGER) AS month, avg(Close) AS mean_close
FROM (SELECT DISTINCT ON (ticker, Date) ticker, Date, Close FROM stock_days)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- yearly max
def yearly_max(prices: DataFrame, value: str = "High") -> DataFrame:
    # A maximum ignores exact copies, so no de-duplication pass is needed.
    return (prices.groupBy("ticker", F.year("Date").alias("year"))
                  .agg(F.max(value).alias(f"max_{value.lower()}")))


def yearly_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest High per ticker and calendar year."""
    return yearly_max(daily_prices(spark, data_dir))


YEARLY_MAX_HIGH_SQL = """
SELECT ticker, CAST(year(Date) AS INTEGER) AS year, max(High) AS max_high
FROM stock_days GROUP BY 1, 2
"""


# ------------------------------------------------------------- ticker summary
def ticker_figures(prices: DataFrame, close_below: float = 60.0,
                   high_above: float = 80.0) -> DataFrame:
    """All per-ticker scalars in one aggregation pass."""
    days = distinct_days(prices.select("ticker", "Date", "Close", "High", "Volume"))
    return days.groupBy("ticker").agg(
        F.avg("Close").alias("mean_close"),
        F.min("Volume").alias("min_volume"),
        F.max("Volume").alias("max_volume"),
        F.count_if(F.col("Close") < close_below).alias("days_close_below_60"),
        (F.lit(100.0) * F.count_if(F.col("High") > high_above) / F.count(F.lit(1)))
            .alias("pct_high_above_80"),
        pearson("High", "Volume").alias("corr_high_volume"),
    )


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker mean close, volume range, threshold counts and correlation."""
    return ticker_figures(daily_prices(spark, data_dir))


TICKER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (ticker, Date) * FROM stock_days),
p AS (SELECT ticker, High::DOUBLE AS h, Volume::DOUBLE AS v FROM d
      WHERE High IS NOT NULL AND Volume IS NOT NULL)
SELECT d.ticker, avg(Close) AS mean_close, min(Volume) AS min_volume, max(Volume) AS max_volume,
       count(*) FILTER (WHERE Close < 60) AS days_close_below_60,
       100.0 * count(*) FILTER (WHERE High > 80) / count(*) AS pct_high_above_80,
       any_value(c.r) AS corr_high_volume
FROM d LEFT JOIN (
    SELECT ticker, CASE WHEN count(*) >= 2 AND stddev_samp(h) > 0 AND stddev_samp(v) > 0
                        THEN covar_samp(h, v) / (stddev_samp(h) * stddev_samp(v)) END AS r
    FROM p GROUP BY ticker) c ON c.ticker = d.ticker
GROUP BY d.ticker
"""


# ------------------------------------------------------------------ peak days
def peak_days(prices: DataFrame, value: str = "High") -> DataFrame:
    """Every (ticker, Date) at the ticker's largest value, ties kept."""
    days = prices.select("ticker", "Date", value)
    return argmax_rows(days, value, ["ticker"]).dropDuplicates(["ticker", "Date"])


def price_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each ticker reached its highest High."""
    return peak_days(daily_prices(spark, data_dir))


PRICE_PEAK_DAYS_SQL = """
SELECT DISTINCT s.ticker, s.Date, s.High FROM stock_days s
JOIN (SELECT ticker, max(High) AS m FROM stock_days GROUP BY 1) p
  ON p.ticker = s.ticker AND s.High = p.m
"""


# -------------------------------------------------------------------- profile
def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of each numeric price column."""
    return profile_long(daily_prices(spark, data_dir), PRICE_COLUMNS)


PRICE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM stock_days" for c in PRICE_COLUMNS)


def price_profile_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile as display text, two decimals with thousands separators."""
    return profile_text(daily_prices(spark, data_dir), PRICE_COLUMNS, 2)


PRICE_PROFILE_FORMATTED_SQL = " UNION ALL ".join(
    "SELECT '{s}' AS summary, ".format(s=s) + ", ".join(
        "format('{{:,.2f}}', ({f}({c}::DOUBLE))::DOUBLE) AS {c}".format(f=f, c=c) for c in PRICE_COLUMNS)
    + " FROM stock_days"
    for s, f in [("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"),
                 ("min", "min"), ("max", "max")])


# ------------------------------------------------------------------- SQL view
def price_days_sql(spark: SparkSession, data_dir: str, ticker: str | None = None,
                   bound: float = 60.0) -> DataFrame:
    """Days of one ticker closing above a bound, through a named SQL view.

    The ticker and bound are bound parameters, never spliced into the text.
    Without a ticker, the alphabetically first one is used.
    """
    prices = daily_prices(spark, data_dir)
    prices.createOrReplaceTempView("stock_days")
    if ticker is None:
        return spark.sql(
            "SELECT Date, Close FROM stock_days "
            "WHERE ticker = (SELECT min(ticker) FROM stock_days) AND Close > :bound",
            args={"bound": bound})
    return spark.sql(
        "SELECT Date, Close FROM stock_days WHERE ticker = :ticker AND Close > :bound",
        args={"ticker": ticker, "bound": bound})


PRICE_DAYS_SQL = """
SELECT Date, Close FROM stock_days
WHERE ticker = (SELECT min(ticker) FROM stock_days) AND Close > 60.0
"""


# ------------------------------------------------------------------ quantiles
def close_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of Close per ticker.

    `percentile_approx` keeps a mergeable sketch per ticker, so a ticker with
    most of the rows still aggregates map-side before its single shuffle row.
    """
    days = distinct_days(prices.select("ticker", "Date", "Close")).filter(F.col("Close").isNotNull())
    q = F.percentile_approx("Close", [0.5, 0.9], accuracy)
    return (days.groupBy("ticker").agg(q.alias("_q"))
                .select("ticker", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def close_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the closing price per ticker."""
    return close_quantiles(daily_prices(spark, data_dir))


# --------------------------------------------------------------------- report
def report(prices: DataFrame) -> DataFrame:
    """The whole daily price report as one long table.

    Columns: ticker, section, period (year, month or null), metric, value.
    Sections: `profile` (count/mean/stddev/min/max of each price column),
    `ratio` (High / Volume), `peak` (peak High and its first day as yyyymmdd),
    `summary` (mean close, volume range, threshold counts, correlation),
    `yearly` (max High per year) and `monthly` (mean Close per month number).
    """
    days = distinct_days(prices)

    def melt(df: DataFrame, section: str, period, metrics: list[str]) -> DataFrame:
        return df.select(
            "ticker", F.lit(section).alias("section"), period.cast("int").alias("period"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"),
        ).select("ticker", "section", "period", "_m.metric", "_m.value")

    profile_aggs = []
    for c in PRICE_COLUMNS:
        x = F.col(c).cast("double")
        profile_aggs += [F.count(c).alias(f"{c}_count"), F.avg(x).alias(f"{c}_mean"),
                         F.stddev_samp(x).alias(f"{c}_stddev"), F.min(x).alias(f"{c}_min"),
                         F.max(x).alias(f"{c}_max")]
    ratio = safe_ratio("High", "Volume")
    per_ticker = days.groupBy("ticker").agg(
        *profile_aggs,
        F.avg(ratio).alias("mean_high_volume_ratio"), F.max(ratio).alias("max_high_volume_ratio"),
        F.max_by(F.date_format("Date", "yyyyMMdd"), F.struct(F.col("High"), -F.unix_date("Date")))
            .alias("peak_day"),
    )
    summary = ticker_figures(prices)
    yearly = yearly_max(prices)
    monthly = month_of_year_mean(prices)
    parts = [
        melt(per_ticker, "profile", F.lit(None),
             [f"{c}_{s}" for c in PRICE_COLUMNS for s in ("count", "mean", "stddev", "min", "max")]),
        melt(per_ticker, "ratio", F.lit(None), ["mean_high_volume_ratio", "max_high_volume_ratio"]),
        melt(per_ticker.withColumn("peak_high", F.col("High_max")), "peak", F.lit(None),
             ["peak_high", "peak_day"]),
        melt(summary, "summary", F.lit(None),
             ["mean_close", "min_volume", "max_volume", "days_close_below_60",
              "pct_high_above_80", "corr_high_volume"]),
        melt(yearly, "yearly", F.col("year"), ["max_high"]),
        melt(monthly, "monthly", F.col("month"), ["mean_close"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full daily price report per ticker, as (ticker, section, period, metric, value)."""
    return report(daily_prices(spark, data_dir))


def price_low_lookup(spark: SparkSession, data_dir: str, low: float | None = None) -> DataFrame:
    """Point lookup: the ticker, date and prices of the days whose Low equals
    `low` (by default the lowest Low in the table)."""
    prices = daily_prices(spark, data_dir)
    value = F.lit(low) if low is not None else prices.agg(F.min("Low")).scalar()
    return lookup(prices, "Low", value, ["ticker", "Date", "Open", "Low", "Close"]).dropDuplicates(["ticker", "Date"])


PRICE_LOW_LOOKUP_SQL = """
SELECT DISTINCT ticker, Date, Open, Low, Close FROM stock_days WHERE Low = (SELECT min(Low) FROM stock_days)
"""


def price_moving_average(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each ticker's closing price by day, with the change from the previous
    close in percent and the mean of the last `n` closes.  Days without a close
    are left out; repeated rows count once."""
    days = (table(spark, data_dir, "stock_days").select("ticker", "Date", "Close").filter(F.col("Close").isNotNull())
            .dropDuplicates(["ticker", "Date"]))
    order = Window.partitionBy("ticker").orderBy("Date")
    before = F.lag("Close").over(order)
    return days.select("ticker", "Date", "Close", F.try_divide(100 * (F.col("Close") - before), before).alias("change_pct"),
                       F.avg("Close").over(order.rowsBetween(1 - n, 0)).alias("mean_close"))


PRICE_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ticker, Date, Close FROM stock_days WHERE Close IS NOT NULL)
SELECT ticker, Date, Close, 100 * (Close - lag(Close) OVER w) / nullif(lag(Close) OVER w, 0) AS change_pct,
       avg(Close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_close
FROM d WINDOW w AS (PARTITION BY ticker ORDER BY Date)
"""


def _block_correlations(rows: pa.Table) -> pa.Table:
    """Correlations between the tickers of two blocks, by matrix products over
    days.  `side` tells the rows of the one block from those of the other; a
    block that meets itself (`x` equals `y`) comes once, as side 0."""
    side, change = rows["side"].to_numpy(), rows["change_pct"].to_numpy()
    tickers, ticker = np.unique(rows["ticker"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    days, day = np.unique(rows["Date"].cast(pa.int32()).to_numpy(), return_inverse=True)
    alone = rows["x"][0] == rows["y"][0]
    left, right = (np.unique(ticker[side == s]) for s in (0, 0 if alone else 1))
    known, value = np.zeros((len(days), len(tickers))), np.zeros((len(days), len(tickers)))
    known[day, ticker], value[day, ticker] = 1, change
    # Centred changes keep the differences of large sums exact enough.
    value -= known * (value.sum(axis=0) / known.sum(axis=0))
    (ka, xa), (kb, xb) = ((known[:, t], value[:, t]) for t in (left, right))
    n, sum_a, sum_b = ka.T @ kb, xa.T @ kb, ka.T @ xb
    squares_a, squares_b, products = (xa ** 2).T @ kb, ka.T @ xb ** 2, xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_a, spread_b = squares_a - sum_a ** 2 / n, squares_b - sum_b ** 2 / n
        steady = (spread_a <= 1e-12 * squares_a) | (spread_b <= 1e-12 * squares_b)
        found = (products - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    a, b = np.nonzero((n >= 2) & ((left[:, None] < right[None, :]) | (not alone)))
    # Names are sorted, so the smaller number is the earlier name.
    first, second = np.minimum(left[a], right[b]), np.maximum(left[a], right[b])
    return pa.table({"ticker_a": pa.array(tickers[first].tolist(), pa.string()), "ticker_b": pa.array(tickers[second].tolist(), pa.string()),
                     "n_days": pa.array(n[a, b].astype(np.int64)),
                     "correlation": pa.array(np.clip(found[a, b], -1, 1), mask=steady[a, b])})


def ticker_correlation(spark: SparkSession, data_dir: str, block: int = 256) -> DataFrame:
    """Correlation of the daily price changes of every two tickers over the
    days on which both have one.

    Tickers are dealt into blocks of about `block`.  Each two blocks are one
    task, which holds their changes as matrices of days and tickers."""
    changes = price_moving_average(spark, data_dir).filter(F.col("change_pct").isNotNull()).select("ticker", "Date", "change_pct")
    blocks = max(1, -(-changes.select("ticker").distinct().count() // block))
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"), F.col("other")
    met = changes.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = met.select("ticker", "Date", "change_pct", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                       (F.col("own") > other).cast("int").alias("side"))
    return pairs.groupBy("x", "y").applyInArrow(_block_correlations, "ticker_a string, ticker_b string, n_days long, correlation double")


TICKER_CORRELATION_SQL = f"""
WITH c AS (SELECT ticker, Date, change_pct AS x FROM ({PRICE_MOVING_AVERAGE_SQL}) WHERE change_pct IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM c a JOIN c b ON a.Date = b.Date AND a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 2
"""
