"""Operation codes of the copy audit log, and column expressions that classify log rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Operation codes.
TRUNCATE = "Truncate"
DELETE_ALL = "Delete"
INSERT = "Insert"
MERGE = "Merge"
DELETE_DROPPED = "Del Incr"
ERROR = "Error"

# Full batch sizes for loads and merges. A smaller batch marks the end of a copy.
LOAD_BATCH_ROWS = 200_000
MERGE_BATCH_ROWS = 10_000


def has_code(*codes: str) -> Column:
    return col("operation_code").isin(*codes)


def is_copy_start() -> Column:
    """Return whether the log row is the truncate or delete step that starts a copy."""
    return has_code(TRUNCATE, DELETE_ALL, DELETE_DROPPED)


def is_full_batch() -> Column:
    """Return whether the log row is a full-size batch, meaning more batches are expected."""
    rows_affected = col("rows_affected")
    return (has_code(INSERT) & rows_affected.eqNullSafe(LOAD_BATCH_ROWS)) | (
        has_code(MERGE) & rows_affected.eqNullSafe(MERGE_BATCH_ROWS)
    )


def is_copy_end() -> Column:
    """Return whether the log row is the final batch of a successful copy."""
    return has_code(INSERT, MERGE) & ~is_full_batch()


def rows_affected_by(*codes: str) -> Column:
    """Return `rows_affected` if the log row has one of the given operation codes, otherwise 0."""
    return coalesce(when(has_code(*codes), col("rows_affected")), lit(0))
