"""Readers and writers for file folders.

Readers return DataFrames over whole folders (every part file), so a
producer may append new part files at any time.  Writers append: running a
job twice adds its rows twice, by design.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType, StructField, StructType

from quarry.functions.scalar import strict_integer

BOM = "﻿"

# CSV options that round-trip text values: quotes are doubled inside quoted
# values (RFC 4180) and surrounding spaces are kept.  Null is an empty
# field; an empty string also reads back as null.
_CSV_ROUND_TRIP = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}


def _strip_bom_names(df: DataFrame) -> DataFrame:
    names = [c.replace(BOM, "") for c in df.columns]
    return df.toDF(*names) if names != df.columns else df


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header row; each column's type is inferred from the data
    (one extra pass over the files)."""
    df = (spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep)
          .options(**_CSV_ROUND_TRIP).csv(path))
    return _strip_bom_names(df)


@contextmanager
def _quick_listing(spark: SparkSession) -> Iterator[None]:
    """Folders within a folder are listed by a few tasks for each core, not
    by one task for each folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _csv_header(spark: SparkSession, path: str | list[str], sep: str, nested: bool) -> StructType | None:
    """The columns that the first line names, or None without any line.

    Without a schema the CSV reader takes every single file as a path of its
    own to find them, which takes longer than reading many small files."""
    lines = spark.read.option("recursiveFileLookup", str(nested).lower()).text(path)
    first = lines.select("value").filter(F.trim("value") != "").first()
    if first is None:
        return None
    line = spark.sparkContext.parallelize([first.value], 1)
    return spark.read.option("header", "true").option("sep", sep).options(**_CSV_ROUND_TRIP).csv(line).schema


def read_csv_text(spark: SparkSession, path: str | list[str], sep: str = ",", multiline: bool = False, nested: bool = False) -> DataFrame:
    """CSV with a header row, every column kept as text.  Fields map to the
    header's columns by position: surplus fields are ignored and missing
    ones are null; an empty field is null.  With `nested` the files may lie in
    folders within the folder."""
    reader = (spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", str(nested).lower())
              .option("multiLine", str(multiline).lower()).options(**_CSV_ROUND_TRIP))
    with _quick_listing(spark):
        header = None if multiline else _csv_header(spark, path, sep, nested)
        return _strip_bom_names((reader.schema(header) if header else reader).csv(path))


def read_csv_declared(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = ",", nested: bool = False) -> DataFrame:
    """CSV with a header row, read with a declared schema matched by position.

    Fields are read as text and converted here: an integer column accepts
    only an optionally signed run of digits (surrounding spaces allowed)
    within its type's range, anything else becomes null and the row stays.
    Other types use Spark's own conversion, null on failure.  With `nested`
    the files may lie in folders within the folder.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    with _quick_listing(spark):
        raw = (spark.read.schema(as_text).option("header", "true").option("sep", sep)
               .option("recursiveFileLookup", str(nested).lower())
               .option("mode", "PERMISSIVE").options(**_CSV_ROUND_TRIP).csv(path))
    return convert_text_columns(raw, schema)


def convert_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns, by position, to the types of `schema`; values
    that do not convert become null."""
    cols = []
    for src, field in zip(df.columns, schema.fields):
        t = field.dataType
        if isinstance(t, (IntegerType, LongType, ShortType)):
            cols.append(strict_integer(F.col(src), t.simpleString()).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(t).alias(field.name))
    return df.select(*cols)


def read_tsv_headerless(spark: SparkSession, path: str, names: tuple[str, str] = ("class", "text")) -> DataFrame:
    """Tab-separated lines without a header and without quoting: the text
    before the first tab and everything after it, byte for byte (quotes,
    repeated spaces and further tabs included)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    first, rest = names
    tab = F.instr("value", "\t")
    return lines.select(F.when(tab > 0, F.substring(F.col("value"), F.lit(1), tab - 1)).otherwise("").alias(first),
                        F.when(tab > 0, F.substring(F.col("value"), tab + 1, F.length("value"))).otherwise("").alias(rest))


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from the data; a missing key is null."""
    return spark.read.json(path)


def read_json_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines read with a declared schema, fields matched by name."""
    return spark.read.schema(schema).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_parquet_as(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder read as a requested schema: columns are taken by
    position and converted, a value that does not convert becoming null
    (instead of failing the read)."""
    return convert_text_columns(spark.read.parquet(path), schema)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None,
                as_list: bool = True) -> DataFrame:
    """`label index:value ...` lines (1-based indices) as label and features.

    Giving `num_features` saves the pass that finds the largest index.  With
    `as_list` the features come back as a dense list of doubles."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    df = reader.load(path)
    return df.select("label", vector_to_array("features").alias("features")) if as_list else df


def rows_table(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """A table from literal rows (arrays allowed)."""
    return spark.createDataFrame(rows, schema)


def id_range(spark: SparkSession, n: int) -> DataFrame:
    """Ids 0 .. n-1 in a column `id`."""
    return spark.range(n)


def evened(df: DataFrame) -> DataFrame:
    """The same rows in partitions of a reasonable size.  Rows read from very
    many small files would else be written as very many small files again."""
    return df.hint("rebalance")


def append_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Append as CSV part files with a header; a rerun adds the rows again."""
    (df.write.mode("append").option("header", "true").option("sep", sep)
       .options(**_CSV_ROUND_TRIP).csv(path))


def append_parquet(df: DataFrame, path: str) -> None:
    """Append as Parquet part files; a rerun adds the rows again."""
    df.write.mode("append").parquet(path)
