"""Running aggregates over the log stream.

Each stored row records the last micro-batch merged into it, so a replayed batch is not counted twice.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from keepstep.jobs.merge import merge_into
from keepstep.operators.history import hourly_activity, target_status
from keepstep.operators.merge import OnMatch, new, old
from keepstep.sources.base import Target
from keepstep.spec import TableSpec
from keepstep.streaming.batches import for_each_batch

LAST_BATCH_COL = "last_batch"


def status_spec() -> TableSpec:
    """Return the spec of the table maintained by `track_status`."""
    schema = f"""
        target_table string, last_log_id bigint, last_logged_at timestamp_ntz, status string,
        errors bigint, rows_copied bigint, {LAST_BATCH_COL} string
    """
    return TableSpec(schema, key="target_table")


def activity_spec() -> TableSpec:
    """Return the spec of the table maintained by `track_activity`."""
    schema = f"""
        source_server string, hour_start timestamp_ntz, statements bigint, errors bigint,
        rows_copied bigint, rows_deleted bigint, {LAST_BATCH_COL} string
    """
    return TableSpec(schema, key=["source_server", "hour_start"], nullable_key=True)


def _sums(*names: str) -> dict[str, Column]:
    return {name: old(name) + new(name) for name in names}


def _make_batch_aggregator(
    table: Target,
    aggregate: Callable[[DataFrame], DataFrame],
    update_exprs: Mapping[str, Column],
) -> Callable[[DataFrame, str], None]:
    idempotent_update = OnMatch(
        old(LAST_BATCH_COL) != new(LAST_BATCH_COL), update_exprs
    )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_into(
            table,
            aggregate(batch_df).withColumn(LAST_BATCH_COL, lit(batch_name)),
            on_match=idempotent_update,
        )

    return merge_batch


def track_status(
    log: DataFrame, table: Target, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start tracking status and totals per target. Late rows add to the totals but never overwrite a newer status."""
    is_newer = new("last_log_id") > old("last_log_id")
    latest_exprs = {
        name: when(is_newer, new(name)).otherwise(old(name))
        for name in ("last_log_id", "last_logged_at", "status")
    }
    update_exprs = {**latest_exprs, **_sums("errors", "rows_copied")}
    return for_each_batch(
        log,
        checkpoint,
        _make_batch_aggregator(table, target_status, update_exprs),
        every,
    )


def track_activity(
    log: DataFrame, table: Target, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start tracking totals per source server and hour. Late rows are always counted."""
    update_exprs = _sums("statements", "errors", "rows_copied", "rows_deleted")
    return for_each_batch(
        log,
        checkpoint,
        _make_batch_aggregator(table, hourly_activity, update_exprs),
        every,
    )
