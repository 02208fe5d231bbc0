import math

from pyspark.sql import functions as F

from quarry.plans import passengers as P

from .oracle import assert_same


def test_missing_data_queries(spark, sf_small):
    assert_same(P.passengers_complete(spark, sf_small), P.PASSENGERS_COMPLETE_SQL, sf_small)
    assert_same(P.passengers_mostly_complete(spark, sf_small), P.PASSENGERS_MOSTLY_COMPLETE_SQL, sf_small)
    assert_same(P.passengers_with_age(spark, sf_small), P.PASSENGERS_WITH_AGE_SQL, sf_small)
    assert_same(P.passengers_filled(spark, sf_small), P.PASSENGERS_FILLED_SQL, sf_small)
    assert_same(P.passengers_age_imputed(spark, sf_small), P.PASSENGERS_AGE_IMPUTED_SQL, sf_small)


def test_odd_rows(spark, odd_dir):
    assert_same(P.passengers_complete(spark, odd_dir), P.PASSENGERS_COMPLETE_SQL, odd_dir)
    assert_same(P.passengers_mostly_complete(spark, odd_dir), P.PASSENGERS_MOSTLY_COMPLETE_SQL, odd_dir)
    assert_same(P.passengers_filled(spark, odd_dir), P.PASSENGERS_FILLED_SQL, odd_dir)
    assert_same(P.fares_top(spark, odd_dir), P.FARES_TOP_SQL, odd_dir)
    assert_same(P.fare_survival_curves(spark, odd_dir), P.FARE_SURVIVAL_CURVES_SQL, odd_dir)


def test_sql_and_filters(spark, sf_small):
    assert_same(P.passengers_selected(spark, sf_small), P.PASSENGERS_SELECTED_SQL, sf_small)
    assert_same(P.passengers_matching(spark, sf_small), P.PASSENGERS_MATCHING_SQL, sf_small)
    assert_same(P.fares_top(spark, sf_small), P.FARES_TOP_SQL, sf_small)


def test_matching_values_are_data(spark, sf_small):
    # A quote in a value is compared literally, never parsed as SQL.
    df = P.passengers_matching(spark, sf_small, [("Name", "O'Brien' OR '1'='1")])
    assert df.count() == 0
    assert P.passengers_matching(spark, sf_small, []).count() == P.passengers(spark, sf_small).count()


def test_scores_and_rules(spark, sf_small):
    assert_same(P.fare_survival_auc(spark, sf_small), P.FARE_SURVIVAL_AUC_SQL, sf_small)
    assert_same(P.fare_survival_curves(spark, sf_small), P.FARE_SURVIVAL_CURVES_SQL, sf_small)
    assert_same(P.sex_rule_quality(spark, sf_small), P.SEX_RULE_QUALITY_SQL, sf_small)
    assert_same(P.passengers_one_hot(spark, sf_small), P.PASSENGERS_ONE_HOT_SQL, sf_small)


def test_split_is_repeatable(spark, sf_small):
    a = P.passenger_split(spark, sf_small)
    b = P.passenger_split(spark, sf_small).repartition(7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.filter(F.col("side") == "train").count() / n
    assert abs(share - 0.7) <= 3 / math.sqrt(n)


def test_survival_classifier_laws(spark, sf_small):
    row = P.survival_classifier(spark, sf_small).collect()[0]
    assert row.auc >= 0.75
    assert row.auc_hard <= row.auc + 0.05
    scored = P.survival_scored_rows(spark, sf_small)
    assert scored.filter(((F.col("probability") > 0.5).cast("int") != F.col("prediction"))).count() == 0
    train = scored.filter("side = 'train'").join(P.passengers(spark, sf_small), "PassengerId")
    means = train.agg(F.avg("probability"), F.avg("Survived")).collect()[0]
    assert abs(means[0] - means[1]) <= 0.01
