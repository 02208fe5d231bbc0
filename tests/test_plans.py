"""Physical-plan checks: built-in expressions only, pushdown and pruning."""

from quarry.plans import passengers, prices, sessions, sms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scalar_and_text_jobs_stay_in_the_jvm(spark, sf_small):
    for df in (sms.sms_tokens(spark, sf_small), sms.sms_keyword_flags(spark, sf_small),
               sms.sms_stop_words_removed(spark, sf_small), sessions.typing_speed_tier(spark, sf_small),
               passengers.passengers_selected(spark, sf_small), prices.ticker_summary(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(prices.price_days_sql(spark, sf_small, ticker="ABC", bound=60.0))
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(Close), EqualTo(ticker,ABC), GreaterThan(Close,60.0)]" in plan
    assert "ReadSchema: struct<ticker:string,Date:date,Close:double>" in plan
    plan = _plan(passengers.passengers_matching(spark, sf_small))
    assert "EqualTo(Pclass,1)" in plan and "EqualTo(Embarked,C)" in plan
