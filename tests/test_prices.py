from quarry.plans import prices

from .oracle import assert_same


def test_yearly_mean_close(spark, sf_small):
    df = prices.yearly_mean_close_formatted(spark, sf_small)
    assert [f.simpleString() for f in df.schema.fields] == ["year:int", "mean_close:string"]
    assert_same(df, prices.YEARLY_MEAN_CLOSE_SQL, sf_small)
    years = [r.year for r in df.collect()]
    assert years == sorted(years)


def test_month_and_year(spark, sf_small):
    assert_same(prices.month_of_year_mean_close(spark, sf_small), prices.MONTH_OF_YEAR_MEAN_CLOSE_SQL, sf_small)
    assert_same(prices.yearly_max_high(spark, sf_small), prices.YEARLY_MAX_HIGH_SQL, sf_small)


def test_ticker_summary(spark, sf_small):
    assert_same(prices.ticker_summary(spark, sf_small), prices.TICKER_SUMMARY_SQL, sf_small)


def test_peak_days(spark, sf_small):
    assert_same(prices.price_peak_days(spark, sf_small), prices.PRICE_PEAK_DAYS_SQL, sf_small)


def test_profiles(spark, sf_small):
    assert_same(prices.price_profile(spark, sf_small), prices.PRICE_PROFILE_SQL, sf_small)
    assert_same(prices.price_profile_formatted(spark, sf_small), prices.PRICE_PROFILE_FORMATTED_SQL, sf_small)


def test_sql_view(spark, sf_small):
    assert_same(prices.price_days_sql(spark, sf_small), prices.PRICE_DAYS_SQL, sf_small)


def test_quantiles_within_rank_error(spark, sf_small):
    got = {r.ticker: (r.p50, r.p90) for r in prices.close_quantiles_approx(spark, sf_small).collect()}
    days = prices.distinct_days(prices.daily_prices(spark, sf_small)).filter("Close IS NOT NULL")
    import math
    for ticker, closes in days.groupBy("ticker").agg({"Close": "collect_list"}).collect():
        closes = sorted(closes)
        n = len(closes)
        for q, v in zip((0.5, 0.9), got[ticker]):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(closes) if c == v]
            assert any(abs(r - exact) <= max(1, 0.01 * n) for r in ranks)


def test_report_has_every_section(spark, sf_small):
    sections = {r.section for r in prices.price_report(spark, sf_small).select("section").distinct().collect()}
    assert sections == {"profile", "ratio", "peak", "summary", "yearly", "monthly"}


def test_report_sections_equal_the_standalone_jobs(spark, sf_small):
    import math
    rep = prices.price_report(spark, sf_small)
    summary = {(r.ticker, r.metric): r.value for r in rep.filter("section = 'summary'").collect()}
    for r in prices.ticker_summary(spark, sf_small).collect():
        for m in ("mean_close", "min_volume", "max_volume", "days_close_below_60", "pct_high_above_80"):
            assert math.isclose(summary[(r.ticker, m)], float(r[m]), rel_tol=1e-12)
    yearly = {(r.ticker, r.period): r.value for r in rep.filter("section = 'yearly'").collect()}
    assert yearly == {(r.ticker, r.year): r.max_high for r in prices.yearly_max_high(spark, sf_small).collect()}
    monthly = {(r.ticker, r.period): r.value for r in rep.filter("section = 'monthly'").collect()}
    want = {(r.ticker, r.month): r.mean_close for r in prices.month_of_year_mean_close(spark, sf_small).collect()}
    assert monthly.keys() == want.keys()
    assert all((monthly[k] is None and want[k] is None) or math.isclose(monthly[k], want[k], rel_tol=1e-12) for k in want)
