"""Person CSV drops: `;`-separated files of Nombre;Edad;Telefono;anio_nacimiento
(name, age, phone, birth year) with a header line, sometimes behind a
byte-order mark, sometimes delivered twice.

Readers take a folder of drop files, which may lie in folders of their own;
`bad_lines` and `quarantine` work on the raw lines (batch_id, line_no, line)
so a loader can skip what does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.scalar import strict_integer, whole_part
from quarry.operators import missing, relational
from quarry.sources import files

PERSON_SCHEMA = StructType([
    StructField("Nombre", StringType()),
    StructField("Edad", IntegerType()),
    StructField("Telefono", LongType()),
    StructField("anio_nacimiento", IntegerType()),
])
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]
SEP = ";"


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Drops read with the header's column names, every value as text."""
    df = files.read_csv_text(spark, path, sep=SEP, nested=True)
    return df.select(*df.columns[:len(PERSON_COLUMNS)])


def read_typed(spark: SparkSession, path: str | list[str], schema: StructType = PERSON_SCHEMA) -> DataFrame:
    """Drops read with a declared schema matched by position; an integer
    field that is not a whole number in range is null and the row stays."""
    return files.read_csv_declared(spark, path, schema, sep=SEP, nested=True)


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop rows whose every field is null."""
    return missing.drop_all(df)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; numbers in plain decimal."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def merge_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union of a typed and an all-text table into one all-text table."""
    return relational.union_by_position(left, right, as_text=True)


def load_differences(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Rows that a typed and an all-text load of the same drops don't share,
    with their number in each (`n_typed`, `n_text`)."""
    return relational.count_differences(as_text(typed), text, "n_typed", "n_text")


# Fields of a line outside double quotes: a quoted field may hold `;` and
# doubled quotes.
_QUOTED = '"(?:[^"]|"")*"'


def field_count(line) -> "F.Column":
    return F.regexp_count(F.regexp_replace(line, _QUOTED, "Q"), F.lit(SEP)) + 1


def line_fields(line) -> "F.Column":
    """The fields of one line as a struct of texts, by position."""
    text_schema = ", ".join(f"`{c}` STRING" for c in PERSON_COLUMNS)
    return F.from_csv(line, text_schema, {"sep": SEP, "quote": '"', "escape": '"',
                                          "ignoreLeadingWhiteSpace": "false",
                                          "ignoreTrailingWhiteSpace": "false"})


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the person schema, with a reason:
    `field_count` for other than four fields, else `bad_value` when a
    non-empty age, phone or birth year is not an integer of its type.
    A drop delivered twice gives one row per (batch_id, line_no)."""
    data = lines.filter(F.col("line_no") > 0).dropDuplicates(["batch_id", "line_no"])
    fields = line_fields(F.col("line"))

    def wrong(name: str, target: str):
        v = fields[name]
        return v.isNotNull() & (v != "") & strict_integer(v, target).isNull()

    reason = (F.when(field_count(F.col("line")) != len(PERSON_COLUMNS), "field_count")
               .when(wrong("Edad", "int") | wrong("Telefono", "bigint") | wrong("anio_nacimiento", "int"),
                     "bad_value"))
    return (data.select("batch_id", "line_no", "line", reason.alias("reason"))
                .filter(F.col("reason").isNotNull()))


def quarantine(spark: SparkSession, bad: DataFrame, path: str) -> DataFrame:
    """Append bad lines to a quarantine table folder and read it back."""
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def register_rows(lines: DataFrame) -> DataFrame:
    """One typed person per data line (batch_id, line_no), numbers read
    leniently; a value that is no number is null and the row stays."""
    once = lines.filter(F.col("line_no") > 0).groupBy("batch_id", "line_no").agg(F.min("line").alias("line"))
    fields = once.select("batch_id", "line_no", line_fields(F.col("line")).alias("f"))
    return fields.select("batch_id", "line_no", F.nullif(F.col("f.Nombre"), F.lit("")).alias("Nombre"),
                         whole_part(F.col("f.Edad"), "int").alias("Edad"), whole_part(F.col("f.Telefono"), "bigint").alias("Telefono"),
                         whole_part(F.col("f.anio_nacimiento"), "int").alias("anio_nacimiento"))


def load_register(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Add the lines that the register table at `path` does not hold yet, and
    return the table.  Loading drops again, also after a load that stopped
    half-way, adds only what is missing."""
    rows = register_rows(lines)
    # An empty append creates the table on the first load.
    rows.limit(0).write.mode("append").parquet(path)
    held = spark.read.parquet(path).select("batch_id", "line_no")
    rows.join(held, ["batch_id", "line_no"], "left_anti").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def merge_drops(spark: SparkSession, typed_paths: list[str], text_paths: list[str], out_dir: str) -> DataFrame:
    """Merge drops read with declared types and drops read as text.

    Keeps each side as its own Parquet output, writes their all-text union
    once as comma-separated CSV with a header and once as Parquet (all
    appended), and returns the two sides merged by position into one all-text
    table.  The drops, which may be very many small files, are read once.
    """
    typed, text = read_typed(spark, typed_paths), read_text(spark, text_paths)
    files.append_parquet(files.evened(typed), f"{out_dir}/typed_parquet")
    files.append_parquet(files.evened(text), f"{out_dir}/text_parquet")
    union = merge_by_position(files.read_parquet(spark, f"{out_dir}/typed_parquet"), files.read_parquet(spark, f"{out_dir}/text_parquet"))
    files.append_csv(union, f"{out_dir}/merged_csv", sep=",")
    files.append_parquet(union, f"{out_dir}/merged_parquet")
    return union
