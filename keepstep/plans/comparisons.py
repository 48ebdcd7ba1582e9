"""Read-only plans that compare the EmailLog replica with its source."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.operators import compare
from keepstep.operators.changes import in_range
from keepstep.operators.sketches import find_deleted_keys_approx
from keepstep.plans.hub import EMAIL_CONTENT_COLUMNS, SAVED_MARK, Hub

IDS_PER_RANGE = 10_000
SAMPLE_FRACTION = 0.1


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    hub = Hub(spark, data_dir)
    return hub.read("src_email_log"), hub.read("tgt_email_log")


def sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action that an incremental copy with deletes would apply to each email."""
    return compare.preview_sync(
        *_read_source_and_target(spark, data_dir),
        ["id"],
        EMAIL_CONTENT_COLUMNS,
        "row_version",
        SAVED_MARK,
    )


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mismatched email and whether the next incremental copy will fix it."""
    return compare.diff_rows(
        *_read_source_and_target(spark, data_dir),
        ["id"],
        EMAIL_CONTENT_COLUMNS,
        in_range("row_version", SAVED_MARK),
    )


def range_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and match status per id range, so that only mismatched ranges need to be recopied."""
    return compare.reconcile_ranges(
        *_read_source_and_target(spark, data_dir),
        "id",
        EMAIL_CONTENT_COLUMNS,
        IDS_PER_RANGE,
    )


def sampled_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row mismatch rate from a 10 percent sample of ids."""
    return compare.estimate_mismatch_rate(
        *_read_source_and_target(spark, data_dir),
        ["id"],
        EMAIL_CONTENT_COLUMNS,
        SAMPLE_FRACTION,
    )


def approx_delete_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that were definitely deleted from the source, using a Bloom filter of its keys."""
    return find_deleted_keys_approx(*_read_source_and_target(spark, data_dir), ["id"])


def column_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column for emails present in both source and target."""
    return compare.reconcile_columns(
        *_read_source_and_target(spark, data_dir), ["id"], EMAIL_CONTENT_COLUMNS
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email changes that a replica updated only from the change feed would still be missing."""
    hub = Hub(spark, data_dir)
    return compare.find_feed_gaps(
        hub.read("src_email_log"),
        hub.read("email_log_feed"),
        ["id"],
        "row_version",
        SAVED_MARK,
    )
