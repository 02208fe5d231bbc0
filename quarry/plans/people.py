"""Person-record jobs that work on the raw drop lines themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table, work_dir
from quarry.sources import people


def people_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the drop lines that do not fit the person schema, with a
    reason, in a table under the job's working folder."""
    bad = people.bad_lines(table(spark, data_dir, "people_lines"))
    return people.quarantine(spark, bad, work_dir(spark, "people-quarantine"))


def people_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person register of all drops, each line once.  The drops are
    loaded twice, as a scheduler that repeats a job would; the second load
    adds nothing."""
    lines, path = table(spark, data_dir, "people_lines"), work_dir(spark, "people-register")
    people.load_register(spark, lines, path)
    return people.load_register(spark, lines, path)
