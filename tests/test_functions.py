from pyspark.sql import functions as F

from quarry.functions import scalar as S
from quarry.operators import relational, stats
from quarry.sources import files


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("2024-03-05 13:45:00", "12.7", "a@B.com", "Free FREEDOM winwin", '{"u": {"t": [1, 2]}}', 3.0, 0.0)],
        "ts string, num string, mail string, txt string, js string, x double, zero double"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    r = df.select(
        S.day_of_month("ts").alias("d"), S.hour_of_day("ts").alias("h"), S.month_of_year("ts").alias("m"),
        S.calendar_year("ts").alias("y"), S.fixed_decimals(F.lit(1234567.891), 2).alias("f"),
        S.to_number("num").alias("dbl"), S.to_number("num", "int").alias("i"),
        S.safe_ratio("x", "zero").alias("r"), S.raise_to("x", 2).alias("p"),
        S.email_domain("mail").alias("dom"), S.contains_ignore_case("txt", "free").alias("has"),
        S.count_ignore_case("txt", "win").alias("n"), S.fill_template("%s-%d", "mail", F.lit(7)).alias("t"),
        S.json_path("js", "$.u.t[1]", "int").alias("j"), S.char_length(F.lit("a😀")).alias("len"),
    ).first()
    assert (r.d, r.h, r.m, r.y) == (5, 13, 3, 2024)
    assert r.f == "1,234,567.89" and r.dbl == 12.7 and r.i == 12 and r.r is None and r.p == 9.0
    assert r.dom == "b.com" and r.has and r.n == 2 and r.t == "a@B.com-7" and r.j == 2 and r.len == 2


def test_email_domain_edges(spark):
    df = spark.createDataFrame([("no-at",), ("x@",), ("a@b@c",), (None,)], "m string")
    assert [r.d for r in df.select(S.email_domain("m").alias("d")).collect()] == [None, None, "b@c", None]


def test_token_count_udf_parity(spark):
    df = spark.createDataFrame([(["a", "b", ""],), ([],)], "t array<string>")
    py_len = F.udf(len, "int")
    rows = df.select(F.size("t").alias("native"), py_len("t").alias("udf")).collect()
    assert all(r.native == r.udf for r in rows)
    assert "BatchEvalPython" not in df.select(F.size("t"))._jdf.queryExecution().executedPlan().toString()


def test_stats_operators(spark):
    # Made-up sales rows with a tie at the maximum.
    df = spark.createDataFrame([("G", "a", 200.0), ("G", "b", 870.0), ("F", "c", 870.0), ("F", "d", 350.0)],
                               "Company string, Person string, Sales double")
    means = {r.Company: r["avg(Sales)"] for r in stats.group_mean(df, ["Company"]).collect()}
    assert means == {"G": 535.0, "F": 610.0}
    assert sorted(r.Person for r in stats.argmax_rows(df, "Sales").collect()) == ["b", "c"]
    assert [tuple(r) for r in relational.lookup(df, "Person", "d", ["Company", "Sales"]).collect()] == [("F", 350.0)]
    prof = {r.column_name: r for r in stats.profile_long(df, ["Sales"]).collect()}
    assert prof["Sales"].n == 4 and prof["Sales"].max == 870.0
    corr = df.agg(stats.pearson("Sales", "Sales").alias("c")).first().c
    assert abs(corr - 1.0) < 1e-12
    const = df.withColumn("k", F.lit(1.0)).agg(stats.pearson("Sales", "k").alias("c")).first().c
    assert const is None


def test_declared_json(spark, scratch_dir):
    import os
    os.makedirs(scratch_dir + "/j")
    with open(scratch_dir + "/j/a.json", "w") as f:
        f.write('{"name": "a"}\n{"name": "b", "age": 3}\n')
    rows = files.read_json_declared(spark, scratch_dir + "/j", "age int, name string").collect()
    assert [(r.name, r.age) for r in rows] == [("a", None), ("b", 3)]
