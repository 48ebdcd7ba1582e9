"""Extraction plans for EmailLog: high-water marks, incremental changes, batch ranges and keyset pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keepstep.frames import with_label_columns, run_concurrently, union_all
from keepstep.functions.log_codes import LOAD_BATCH_ROWS, MERGE_BATCH_ROWS
from keepstep.functions.text import from_text
from keepstep.operators import batches, changes
from keepstep.operators.sketches import estimate_change_volume
from keepstep.plans.hub import SAVED_MARK, SAVED_TIME_MARK, Hub

# A version between the saved high-water mark and the latest version, and a batch size for slow connections.
MIDWAY_VERSION = 6_000_000_000
SMALL_BATCH_ROWS = 500

PARALLEL_COPIES = 16
LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168)


def changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails written since the saved high-water mark, as a 'bounded' extract followed by an 'open' one."""
    emails_df = Hub(spark, data_dir).read("src_email_log")
    bounded_df = changes.get_changes_since(
        emails_df, "row_version", SAVED_MARK, MIDWAY_VERSION
    )
    open_ended_df = changes.get_changes_since(emails_df, "row_version", MIDWAY_VERSION)
    return with_label_columns(bounded_df, extract_name="bounded").union(
        with_label_columns(open_ended_df, extract_name="open")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the high-water marks for four copy modes to the control table and return them as a single row."""
    hub = Hub(spark, data_dir)
    control = hub.control
    mark_inputs = {
        "full_load_mark": (hub.read("src_email_log"), "row_version", None),
        "incremental_mark": (hub.read("email_log_feed"), "row_version", SAVED_MARK),
        "time_mark": (hub.read("src_email_log"), "modified_at", None),
        "last_key": (hub.read("tgt_email_log"), "id", None),
    }
    run_concurrently(
        spark,
        lambda name: control.update(
            name, mark=changes.high_water_mark(*mark_inputs[name])
        ),
        mark_inputs,
    )
    marks_df = (
        control.marks()
        .groupBy()
        .pivot("target_table", list(mark_inputs))
        .agg(F.max("text"))
    )
    mark_types = {
        name: df.schema[column].dataType
        for name, (df, column, _) in mark_inputs.items()
    }
    return marks_df.select(
        *[
            from_text(col(name), data_type).alias(name)
            for name, data_type in mark_types.items()
        ]
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails that a timestamp-based copy would reread or miss for lookback windows of up to a week."""
    emails_df = Hub(spark, data_dir).read("src_email_log")
    is_changed = changes.in_range("row_version", SAVED_MARK)
    return changes.compute_lookback_coverage(
        emails_df, "modified_at", SAVED_TIME_MARK, is_changed, LOOKBACK_HOURS
    )


def batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pending emails into version ranges with equal row counts, for the default and small batch sizes."""
    emails_df = Hub(spark, data_dir).read("src_email_log")
    ranges_df = batches.compute_batch_ranges(
        emails_df, "row_version", [MERGE_BATCH_ROWS, SMALL_BATCH_ROWS], after=SAVED_MARK
    )
    return ranges_df.withColumnsRenamed(
        {"first": "first_version", "last": "last_version"}
    )


def batch_ranges_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all emails into `modified_at` ranges, keeping rows with the same timestamp in the same batch."""
    emails_df = Hub(spark, data_dir).read("src_email_log")
    ranges_df = batches.compute_batch_ranges(
        emails_df, "modified_at", [MERGE_BATCH_ROWS, SMALL_BATCH_ROWS]
    )
    return ranges_df.withColumnsRenamed({"first": "first_at", "last": "last_at"})


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of emails after the replica's maximum id, for the default and small page sizes."""
    hub = Hub(spark, data_dir)
    last_id = changes.high_water_mark(hub.read("tgt_email_log"), "id")
    emails_df = hub.read("src_email_log")

    def get_page(page_size: int) -> DataFrame:
        return with_label_columns(
            batches.get_keyset_page(emails_df, "id", last_id, page_size),
            page_size=page_size,
        )

    return union_all(
        run_concurrently(spark, get_page, [LOAD_BATCH_ROWS, SMALL_BATCH_ROWS])
    )


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id ranges with roughly equal row counts, so EmailLog can be copied in parallel despite key skew."""
    ranges_df = batches.compute_balanced_key_ranges(
        Hub(spark, data_dir).read("src_email_log"), "id", PARALLEL_COPIES
    )
    return ranges_df.withColumnsRenamed({"first": "first_id", "last": "last_id"})


def approx_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of changed emails and the change feed lag per day."""
    feed_df = Hub(spark, data_dir).read("email_log_feed")
    return estimate_change_volume(
        feed_df, "id", "modified_at", "pulled_at"
    ).withColumnRenamed("day", "pulled_on")
