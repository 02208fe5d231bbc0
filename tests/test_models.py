import numpy as np
from pyspark.sql import functions as F

from quarry.plans import churn, colleges, food, sessions, ships, shop

from .oracle import assert_same


def test_ship_tables(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(ships.cruise_line_index(spark, d), ships.CRUISE_LINE_INDEX_SQL, d)
        assert_same(ships.cruise_line_stats(spark, d), ships.CRUISE_LINE_STATS_SQL, d)
        assert_same(ships.ships_sorted(spark, d), ships.SHIPS_SORTED_SQL, d)
        assert_same(ships.ship_feature_vectors(spark, d), ships.SHIP_FEATURE_VECTORS_SQL, d)


def _ols(x, y):
    a = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return coef, y - a @ coef


def test_crew_models(spark, sf_small):
    row = ships.crew_regression(spark, sf_small).collect()[0]
    assert row.r2 >= 0.8 and abs(row.mse - row.rmse ** 2) < 1e-9 * max(1, row.mse)
    diag = ships.crew_linreg_diagnostics(spark, sf_small).collect()[0]
    pdf = ships.usable_ships(spark, sf_small).toPandas()
    coef, resid = _ols(pdf[ships.SPECS].to_numpy(float), pdf["crew"].to_numpy(float))
    assert diag.n == len(pdf) and diag.degrees_of_freedom == len(pdf) - 7
    assert abs(diag.min_residual - resid.min()) < 1e-6 and abs(diag.max_residual - resid.max()) < 1e-6


def test_spend_models(spark, sf_small, scratch_dir):
    row = shop.spend_regression(spark, sf_small, report=f"{scratch_dir}/counts").collect()[0]
    reported = spark.read.parquet(f"{scratch_dir}/counts").collect()
    assert reported == shop.spend_input_counts(spark, sf_small).collect()
    n = row.n_train + row.n_test
    assert n == shop.usable_customers(spark, sf_small).count()
    assert row.r2 >= 0.95 and (n <= 1000 or 0.25 <= row.n_test / n <= 0.35)
    got = {r.term: r.coefficient for r in shop.spend_linreg_coefficients(spark, sf_small).collect()}
    pdf = shop.usable_customers(spark, sf_small).toPandas()
    coef, _ = _ols(pdf[shop.USAGE].to_numpy(float), pdf[shop.LABEL].to_numpy(float))
    for name, want in zip(shop.USAGE + ["intercept"], coef):
        assert abs(got[name] - want) <= 1e-6 * max(1, abs(want))
    counts = shop.spend_input_counts(spark, sf_small).collect()[0]
    assert counts.n_customers - counts.n_dropped == n


def test_email_domains(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(shop.customer_email_domains(spark, d), shop.CUSTOMER_EMAIL_DOMAINS_SQL, d)


def _newton_logit(x, y):
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (y - p)
        h = (a * (p * (1 - p))[:, None]).T @ a
        step = np.linalg.solve(h, g)
        w += step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_churn(spark, sf_small, odd_dir, scratch_dir):
    for d in (sf_small, odd_dir):
        assert_same(churn.churn_onboard_by_year(spark, d), churn.CHURN_ONBOARD_BY_YEAR_SQL, d)
    got = {r.term: r.coefficient for r in churn.churn_logreg_coefficients(spark, sf_small).collect()}
    pdf = churn.labelled(spark, sf_small).toPandas()
    want = _newton_logit(pdf[churn.FEATURES].to_numpy(float), pdf["label"].to_numpy(float))
    for name, w in zip(churn.FEATURES + ["intercept"], want):
        assert abs(got[name] - w) <= 1e-4 * max(1, abs(w)), (name, got[name], w)
    scored = churn.churn_train_and_score(spark, sf_small, report=f"{scratch_dir}/quality")
    assert scored.count() == churn.accounts(spark, sf_small).filter("Churn IS NULL").count()
    assert scored.filter((F.col("probability") > 0.5).cast("int") != F.col("prediction")).count() == 0
    q, reported = churn.churn_model_quality(spark, sf_small).first(), spark.read.parquet(f"{scratch_dir}/quality").first()
    assert q.train_auc >= 0.8 and q.train_accuracy > q.majority_share
    assert all(abs(q[c] - reported[c]) < 1e-9 for c in q.asDict())


def test_colleges(spark, sf_small):
    assert_same(colleges.college_group_counts(spark, sf_small), colleges.COLLEGE_GROUP_COUNTS_SQL, sf_small)
    rows = colleges.college_tree_comparison(spark, sf_small).collect()
    assert {r.model for r in rows} == {"tree", "forest", "boosted"}
    for r in rows:
        assert r.auc >= 0.85 and r.accuracy > 0.5


def test_food(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(food.food_spoilage_rates(spark, d), food.FOOD_SPOILAGE_RATES_SQL, d)
    rows = food.spoilage_root_cause(spark, sf_small).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert [r.feature for r in rows if r.rank == 1] == ["C"]


def test_sessions(spark, sf_small):
    assert_same(sessions.typing_speed_tier(spark, sf_small), sessions.TYPING_SPEED_TIER_SQL, sf_small)
    assert_same(sessions.session_standard_scale(spark, sf_small), sessions.SESSION_STANDARD_SCALE_SQL, sf_small)
    assert_same(sessions.session_kmeans_cost(spark, sf_small), sessions.SESSION_KMEANS_COST_SQL, sf_small)
    n = sessions.sessions(spark, sf_small).count()
    seg = sessions.session_segments(spark, sf_small).orderBy("cluster").collect()
    assert [r.cluster for r in seg] == [0, 1, 2] and sum(r.size for r in seg) == n
    cmp = sessions.session_compare_k(spark, sf_small).collect()
    cost = {r.k: r.cost for r in cmp}
    assert cost[3] < cost[2]
    for k in (2, 3):
        assert sum(r.size for r in cmp if r.k == k) == n


def test_tiers_are_contiguous(spark):
    from quarry.functions.scalar import speed_tier
    df = spark.createDataFrame([(60.0, 0), (60.5, 0), (80.0, 0), (80.5, 0), (65.0, 1), (65.5, 1),
                                (85.0, 1), (85.5, 1), (None, 0)], "s double, f int")
    got = [r.t for r in df.select(speed_tier("s", "f").alias("t")).collect()]
    assert got == ["none", "small", "small", "big", "none", "small", "small", "big", None]


def test_segment_laws_by_brute_force(spark, sf_small):
    import random

    seg = sessions.session_segments(spark, sf_small).orderBy("cluster").collect()
    pdf = sessions.sessions(spark, sf_small).toPandas()
    x = pdf[sessions.FEATURES].to_numpy(float)
    std = x.std(axis=0, ddof=1)
    scaled = x / np.where(std == 0, 1, std)
    centres = np.array([[r[c] for c in sessions.FEATURES] for r in seg]) / np.where(std == 0, 1, std)
    d2 = ((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    assert [int((nearest == k).sum()) for k in range(3)] == [r.size for r in seg]
    cost = d2.min(axis=1).sum()
    rng = random.Random(7)
    for _ in range(5):
        pick = scaled[rng.sample(range(len(scaled)), 3)]
        assert cost <= ((scaled[:, None, :] - pick[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum() + 1e-6


def test_ship_describe_matches_plain_aggregates(spark, sf_small):
    import math

    from .oracle import duck_connection
    got = {r.summary: r.asDict() for r in ships.ship_describe(spark, sf_small).collect()}
    con = duck_connection(sf_small)
    for c in ["Ship_name", "Cruise_line"] + ships.SPECS + ["crew"]:
        numeric = c not in ("Ship_name", "Cruise_line")
        n, lo, hi, mean, sd = con.execute(
            f"SELECT count({c}), min({c}), max({c}), " +
            (f"avg({c}), stddev_samp({c})" if numeric else "NULL, NULL") + " FROM ship_specs").fetchone()
        assert int(got["count"][c]) == n
        if numeric:
            assert math.isclose(float(got["min"][c]), lo) and math.isclose(float(got["max"][c]), hi)
            assert math.isclose(float(got["mean"][c]), mean, rel_tol=1e-9)
            assert math.isclose(float(got["stddev"][c]), sd, rel_tol=1e-9)
        else:
            assert (got["min"][c], got["max"][c]) == (lo, hi)
            assert got["mean"][c] is None and got["stddev"][c] is None
