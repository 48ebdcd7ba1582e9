"""Shared helpers for corpus operators. A corpus is a DataFrame with at least the columns `doc_id` and `text`.

IDs may be null or duplicated, so per-document results are keyed by a hash of the text. This also deduplicates
the results: all copies of a text share one row.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

from keepstep.checkpoints import Checkpoint
from keepstep.operators.joins import look_up

TEXT_KEY = "text_key"

_STEP_SETTINGS = {
    # Shuffle files are not needed once a step is checkpointed, so keep only one step's files on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def text_or_empty() -> Column:
    """Return the document text, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD. Spark accepts invalid bytes, but Arrow does not."""
    return make_valid_utf8(text_or_empty())


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary column."""
    return unhex(md5(value.cast("binary")))


def text_key() -> Column:
    return fingerprint(text_or_empty()).alias(TEXT_KEY)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def saved(input_df: DataFrame, **measures: Column) -> Checkpoint:
    """Run one operator step and checkpoint its output to the cluster's shared directory."""
    with _step_settings(input_df.sparkSession):
        return Checkpoint(input_df, **measures)


def with_columns_once(input_df: DataFrame, **exprs: Column) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once. Spark would inline it into later filters and lambdas."""
    fields = struct(*[expr.alias(name) for name, expr in exprs.items()])
    computed_df = input_df.withColumn("__computed", explode(array(fields)))
    return computed_df.withColumns(
        {name: col("__computed")[name] for name in exprs}
    ).drop("__computed")


def join_as_struct(
    docs: DataFrame, lookup: Checkpoint, name: str, key: Column | None = None
) -> DataFrame:
    """Left join `lookup` as the struct column `name`, matching its first column to `key` (default: the text key).

    The documents are not shuffled if the lookup's measured size is small. Otherwise, the shuffle salts hot keys.
    """
    key_col, *value_cols = lookup.rows.columns
    lookup_df = lookup.rows.select(
        col(key_col).alias("__key"), struct(*value_cols).alias(name)
    )
    keyed_df = docs.drop(name).withColumn("__key", text_key() if key is None else key)
    return look_up(
        keyed_df, lookup_df, ["__key"], ["doc_id"], "left", table_bytes=lookup.size
    ).drop("__key")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if the corpus has that column."""
    updated_df = docs.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated_df
    )
