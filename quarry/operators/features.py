"""Feature stages built from MLlib transformers and estimators."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_stages(cols: list[str], seen_only: bool = True) -> list:
    """Index each category by falling frequency (ties alphabetical), then
    one-hot encode it.

    With `seen_only` every value seen while fitting gets one indicator, and a
    value first met when scoring gets none (all zeros) instead of an error.
    Without it, the last category is the all-zeros reference level.
    """
    index_cols = [f"{c}__index" for c in cols]
    vec_cols = [f"{c}__vec" for c in cols]
    indexer = StringIndexer(inputCols=cols, outputCols=index_cols, stringOrderType="frequencyDesc",
                            handleInvalid="keep" if seen_only else "error")
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=vec_cols, dropLast=True)
    return [indexer, encoder]


def encoded_names(cols: list[str]) -> list[str]:
    return [f"{c}__vec" for c in cols]


def assemble(numeric: list[str], vectors: list[str] | None = None, output: str = "features") -> VectorAssembler:
    """Concatenate numeric and vector columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(numeric) + list(vectors or []), outputCol=output,
                           handleInvalid="error")


def as_array(c: str | Column) -> Column:
    """Dense list of doubles from an MLlib vector column."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, "float64")


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def indexed_categories(df: DataFrame, cols: list[str], keep_all_slots: bool = True) -> DataFrame:
    """Index and one-hot encode `cols` over all non-null values of `df`;
    rows with a null category are dropped.  Adds `<col>_index` (double) and
    `<col>_vec` (list of doubles)."""
    index_cols = [f"{c}_index" for c in cols]
    vec_cols = [f"{c}__v" for c in cols]
    model = Pipeline(stages=[
        StringIndexer(inputCols=cols, outputCols=index_cols, stringOrderType="frequencyDesc",
                      handleInvalid="skip"),
        OneHotEncoder(inputCols=index_cols, outputCols=vec_cols, dropLast=not keep_all_slots),
    ]).fit(df)
    out = model.transform(df)
    for c, v in zip(cols, vec_cols):
        out = out.withColumn(f"{c}_vec", as_array(v)).drop(v)
    return out
