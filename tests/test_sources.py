import csv
import os
import re

from pyspark.sql import functions as F

from quarry.plans import people as people_plan
from quarry.sources import files, people

from .oracle import duck_connection

# Made-up person drops for these tests, with the awkward cases the real
# drops carry: byte-order mark, quoted `;`, padded names, bad numbers,
# surplus and missing fields, a line of empty fields.
DROP = ("﻿Nombre;Edad;Telefono;anio_nacimiento\n"
        "Ana Ruiz;30;5551234567;1994\n"
        "\"Lopez; Eva\";n/a;123;1980\n"
        "  Padded  ;12.5;99999999999;\n"
        ";;;\n"
        "Surplus;40;1;2000;extra\n"
        "Missing;41\n"
        "Signed; +7 ;-3;3000000000\n")


def _write(tmp, name, text):
    os.makedirs(tmp, exist_ok=True)
    with open(os.path.join(tmp, name), "w", encoding="utf-8") as f:
        f.write(text)
    return tmp


def test_typed_and_text_person_reads(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "drops"), "a.csv", DROP)
    typed = people.read_typed(spark, folder).collect()
    assert [tuple(r) for r in typed] == [
        ("Ana Ruiz", 30, 5551234567, 1994), ("Lopez; Eva", None, 123, 1980),
        ("  Padded  ", None, 99999999999, None), (None, None, None, None),
        ("Surplus", 40, 1, 2000), ("Missing", 41, None, None), ("Signed", 7, -3, None)]
    text = people.read_text(spark, folder)
    assert text.columns == ["Nombre", "Edad", "Telefono", "anio_nacimiento"]
    assert [tuple(r) for r in text.collect()][1:3] == [("Lopez; Eva", "n/a", "123", "1980"),
                                                       ("  Padded  ", "12.5", "99999999999", None)]
    assert people.drop_empty(people.read_typed(spark, folder)).count() == 6


def test_drops_in_folders_of_their_own(spark, scratch_dir):
    """One path is enough for any number of drops, and listing them takes no task for each."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, root = spark.conf.get(key), os.path.join(scratch_dir, "drops")
    for k in range(40):
        _write(os.path.join(root, "monthly", f"drop={k}"), "a.csv", DROP)
    for read in (people.read_typed, people.read_text):
        rows = read(spark, root)
        assert rows.columns == ["Nombre", "Edad", "Telefono", "anio_nacimiento"] and rows.count() == 40 * 7
        assert rows.filter("Nombre = 'Ana Ruiz'").count() == 40
    assert spark.conf.get(key) == before


def test_many_small_drops_become_few_files(spark, scratch_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before, root, out = spark.conf.get(key), os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "merged")
    for k in range(40):
        _write(os.path.join(root, "monthly"), f"{k}.csv", DROP)
    # Every drop is a partition of its own.
    spark.conf.set(key, "4m")
    try:
        assert people.merge_drops(spark, [root], [root], out).count() == 2 * 40 * 7
    finally:
        spark.conf.set(key, before)
    for side in ("typed_parquet", "text_parquet"):
        assert len([f for f in os.listdir(os.path.join(out, side)) if f.endswith(".parquet")]) < 10


def test_bad_lines(spark):
    lines = spark.createDataFrame(
        [(1, i, line) for i, line in enumerate(DROP.rstrip("\n").split("\n"))] + [(1, 1, "Ana Ruiz;30;5551234567;1994")],
        "batch_id long, line_no int, line string")
    bad = {r.line_no: r.reason for r in people.bad_lines(lines).collect()}
    assert bad == {2: "bad_value", 3: "bad_value", 5: "field_count", 6: "field_count", 7: "bad_value"}


def test_person_register(spark, scratch_dir):
    # Made-up lines with every way of writing a number.
    more = ["Dec;-3.99;9223372036854775807;1990.", "Out;3000000000;9223372036854775808;.5", "Exp;1e3; +7 ;1.2.3", ";;;"]
    old = [(1, i, line) for i, line in enumerate(DROP.rstrip("\n").split("\n"))]
    new = [(2, i, line) for i, line in enumerate(["header", *more])]
    schema, path = "batch_id long, line_no int, line string", f"{scratch_dir}/register"
    people.load_register(spark, spark.createDataFrame(old + old, schema), path)
    got = people.load_register(spark, spark.createDataFrame(old + new, schema), path)
    rows = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert got.count() == len(rows) == len(old) + len(new) - 2
    assert rows[1, 2] == ("Lopez; Eva", None, 123, 1980) and rows[1, 3] == ("  Padded  ", 12, 99999999999, None)
    assert [rows[2, i] for i in range(1, 5)] == [
        ("Dec", -3, 9223372036854775807, 1990), ("Out", None, None, 0), ("Exp", None, 7, None), (None, None, None, None)]


def test_register_names_equal_the_text_load(spark, odd_dir):
    from collections import Counter
    got = people_plan.people_register(spark, odd_dir)
    lines = spark.read.parquet(os.path.join(odd_dir, "people_lines.parquet")).filter("line_no > 0")
    assert got.count() == lines.select("batch_id", "line_no").distinct().count()
    texts = [r.line for r in lines.groupBy("batch_id", "line_no").agg(F.min("line").alias("line")).collect()]
    want = Counter((next(csv.reader([t], delimiter=";"), [""]) or [""])[0] or None for t in texts if t is not None)
    assert +(want - Counter(r.Nombre for r in got.collect())) == Counter()


def test_people_bad_lines_query(spark, sf_small, odd_dir):
    int_re = re.compile(r"^\s*[+-]?[0-9]+\s*$")
    for d in (sf_small, odd_dir):
        got = {(r.batch_id, r.line_no): r.reason for r in people_plan.people_bad_lines(spark, d).collect()}
        want = {}
        rows = duck_connection(d).execute(
            "SELECT DISTINCT batch_id, line_no, line FROM people_lines WHERE line_no > 0").fetchall()
        for b, n, line in rows:
            fields = next(csv.reader([line], delimiter=";", quotechar='"'))
            if len(fields) != 4:
                want[(b, n)] = "field_count"
                continue
            for f, lim in zip(fields[1:], (2**31, 2**63, 2**31)):
                if f != "" and not (int_re.match(f) and -lim <= int(f) < lim):
                    want[(b, n)] = "bad_value"
        assert got == want


def test_tsv_keeps_text(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "tsv"), "m.tsv",
                    'ham\t"Quoted start  and &amp; £5 😀\nspam\tone\ttab inside\n')
    rows = [tuple(r) for r in files.read_tsv_headerless(spark, folder).collect()]
    assert rows == [("ham", '"Quoted start  and &amp; £5 😀'), ("spam", "one\ttab inside")]


def test_json_missing_key_is_null(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "json"), "p.json", '{"name": "a"}\n{"name": "b", "age": 3}\n')
    rows = files.read_json_inferred(spark, folder).orderBy("name").collect()
    assert [(r.name, r.age) for r in rows] == [("a", None), ("b", 3)]


def test_libsvm_dense_lists(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "svm"), "d.txt", "1.0 1:2 3:4.5\n0.0 4:1\n")
    rows = files.read_libsvm(spark, folder, num_features=4).collect()
    assert [(r.label, r.features) for r in rows] == [(1.0, [2.0, 0.0, 4.5, 0.0]), (0.0, [0.0, 0.0, 0.0, 1.0])]


def test_parquet_as_types_and_appends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pq")
    text = spark.createDataFrame([("a", " 12 ", "99999999999", "x"), ("b", "1.5", None, "2000")],
                                 "Nombre string, Edad string, Telefono string, anio_nacimiento string")
    files.append_parquet(text, path)
    files.append_parquet(text, path)
    got = sorted(tuple(r) for r in files.read_parquet_as(spark, path, people.PERSON_SCHEMA).collect())
    assert got == [("a", 12, 99999999999, None)] * 2 + [("b", None, None, 2000)] * 2


def test_csv_append_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([("x, y", 'say "hi"', None, "  pad "), ("", "b", "c", "d")], "a string, b string, c string, d string")
    files.append_csv(df, path)
    files.append_csv(df, path)
    got = sorted((tuple(r) for r in files.read_csv_text(spark, path, multiline=True).collect()), key=repr)
    # An empty string reads back as null, like an empty field.
    assert got == sorted([("x, y", 'say "hi"', None, "  pad "), (None, "b", "c", "d")] * 2, key=repr)


def test_union_of_typed_and_text(spark):
    typed = spark.createDataFrame([(1, 2)], "a int, b int")
    text = spark.createDataFrame([("x", "y")], "c string, d string")
    out = people.merge_by_position(typed, text)
    assert out.columns == ["a", "b"] and sorted(tuple(r) for r in out.collect()) == [("1", "2"), ("x", "y")]
    assert dict(out.dtypes) == {"a": "string", "b": "string"}


def test_range_and_rows(spark):
    assert files.id_range(spark, 5).agg(F.sum("id")).collect()[0][0] == 10
    assert files.rows_table(spark, [(1, ["a", "b"])], "id long, words array<string>").first().words == ["a", "b"]
