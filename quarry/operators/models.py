"""Fitted pipelines kept as numbered versions in a shared folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "model STRING, note STRING, saved_at TIMESTAMP"


class ModelVersions:
    """The versions of one model, counted from 1.

    A version exists once its record is written, which is the last step of
    saving and fails if that number is taken.  So a save that breaks off leaves
    no version, of two jobs that save at once one fails, and no version is ever
    changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def list(self) -> DataFrame:
        """version, note and saved_at of every version."""
        return self._records().select("version", "note", "saved_at")

    def save(self, model: PipelineModel, note: str = "") -> int:
        """Keeps the model as the next version and returns its number."""
        version = (self._records().agg(F.max("version")).first()[0] or 0) + 1
        path = f"{self._folder}/models/{uuid.uuid4().hex}"
        model.save(path)
        record = self._spark.range(1).select(F.lit(path.rsplit("/", 1)[1]).alias("model"), F.lit(note).alias("note"),
                                             F.current_timestamp().alias("saved_at"))
        record.write.mode("error").json(f"{self._folder}/versions/version={version}")
        return version

    def load(self, version: int | None = None) -> PipelineModel:
        """The version with this number, or the latest one."""
        found = self._records().orderBy(F.col("version").desc())
        row = (found if version is None else found.filter(F.col("version") == version)).first()
        if row is None:
            raise LookupError(f"no version {version or 'at all'} in {self._folder}")
        return PipelineModel.load(f"{self._folder}/models/{row.model}")

    def _records(self) -> DataFrame:
        schema = f"{RECORD}, version INT"
        try:
            return self._spark.read.schema(schema).json(f"{self._folder}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], schema)
