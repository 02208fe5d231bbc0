"""Saved model versions, and tests of regression coefficients."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.operators.models import ModelVersions
from quarry.plans import churn, shop


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def two_sided_p(t: float, freedom: int) -> float:
    """Twice the area of Student's t density beyond |t|, by the trapezoid rule
    on x = |t| + s / (1 - s)."""
    s = np.linspace(0, 1, 400_001)[:-1]
    x = abs(t) + s / (1 - s)
    log_scale = math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2) - 0.5 * math.log(freedom * math.pi)
    return 2 * np.trapezoid(np.exp(log_scale - (freedom + 1) / 2 * np.log1p(x ** 2 / freedom)) / (1 - s) ** 2, s)


def test_spend_coefficient_tests_equal_the_textbook_formulas(spark, folder):
    rows = shop.usable_customers(spark, folder).toPandas()
    x, y = np.column_stack([rows[shop.USAGE], np.ones(len(rows))]), rows[shop.LABEL].to_numpy()
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ weights) ** 2).sum() / (len(y) - 5)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * variance)
    got = {r.term: r for r in shop.spend_coefficient_tests(spark, folder).collect()}
    assert list(got) == shop.USAGE + ["intercept"]
    for r, w, e in zip(got.values(), weights, errors):
        assert math.isclose(r.coefficient, w, rel_tol=1e-6) and math.isclose(r.std_error, e, rel_tol=1e-6)
        assert math.isclose(r.t_value, w / e, rel_tol=1e-6)
        want = two_sided_p(w / e, len(y) - 5)
        assert r.p_value == 0 if want < 1e-9 else math.isclose(r.p_value, want, rel_tol=1e-4)
    assert any(r.p_value > 0 for r in got.values()) or folder.endswith("odd")


def test_churn_versions_score_as_before_they_were_saved(spark, sf_small, scratch_dir):
    rows = churn.churn_model_versions(spark, sf_small, folder=scratch_dir)
    assert rows.dtypes == [("version", "int"), ("Names", "string"), ("Company", "string"), ("probability", "double")]
    by_version = {v: sorted((r.Names, r.Company, r.probability) for r in rows.filter(F.col("version") == v).collect()) for v in (1, 2)}
    now = sorted((r.Names, r.Company, r.probability) for r in churn.churn_train_and_score(spark, sf_small).collect())
    assert len(now) == len(by_version[1]) == len(by_version[2]) > 0
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-3 for a, b in zip(now, by_version[2]))
    assert by_version[1] != by_version[2]
    early = churn.labelled(spark, sf_small).filter("Onboard_date < timestamp_ntz'2014-01-01 00:00:00'")
    model = Pipeline(stages=[churn.assemble(churn.FEATURES), churn._logistic(200)]).fit(early)
    new = churn.accounts(spark, sf_small).filter("Churn is null")
    again = sorted((r.Names, r.Company, r.probability[1]) for r in model.transform(new).collect())
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 for a, b in zip(again, by_version[1]))
    # A second run adds versions and leaves the earlier ones alone.
    before = churn._score(ModelVersions(spark, scratch_dir).load(1), new).select("probability_1").collect()
    churn.churn_model_versions(spark, sf_small, before="2010-01-01", folder=scratch_dir)
    kept = ModelVersions(spark, scratch_dir)
    assert [r.version for r in kept.list().orderBy("version").collect()] == [1, 2, 3, 4]
    assert churn._score(kept.load(1), new).select("probability_1").collect() == before


def test_versions_that_do_not_exist(spark, scratch_dir):
    saved = ModelVersions(spark, scratch_dir)
    for version in (None, 1):
        with pytest.raises(LookupError):
            saved.load(version)
    model = Pipeline(stages=[VectorAssembler(inputCols=["id"], outputCol="x")]).fit(spark.range(3))
    assert saved.save(model, "a note") == 1 and saved.load().transform(spark.range(3)).columns == ["id", "x"]
    assert [r.note for r in saved.list().collect()] == ["a note"]
    with pytest.raises(LookupError):
        saved.load(2)
