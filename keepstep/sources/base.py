"""Base interfaces for the sources and targets used by jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keepstep.functions.columns import column, quoted, resolve_names
from keepstep.operators.changes import Bound, Mark, high_water_mark, in_range
from keepstep.operators.joins import is_broadcastable
from keepstep.operators.merge import LOCATION_COL, get_unchanged_rows, get_upserted_rows
from keepstep.spec import TableSpec

# Added by sources that parse text. Holds the raw record if it is malformed, otherwise null.
RAW_RECORD_COL = "_raw_record"

# Spark reads these two strings back as null when they are used as partition values.
NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")


def no_action(*arguments) -> None:
    """Default no-op callback."""


@dataclass(frozen=True)
class Edits:
    """Checkpointed inserts, updates and deletes, as described in `keepstep.operators.merge`.

    Attributes:
        spec: The target's spec, with the merge key used to match the rows.
        supplied: The columns present in the incoming changes.
        locations: The files or partitions that contain the updated and deleted rows.
        key_bytes: The size of those rows' keys in bytes.
    """

    rows: DataFrame
    spec: TableSpec
    supplied: Sequence[str]
    locations: Sequence
    count: int
    key_bytes: int

    def applied_to(
        self, existing_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Apply the edits to `existing_df`, the rows at `locations`, and return the result partitioned for writing."""
        unchanged_df = get_unchanged_rows(
            existing_df, self.rows, self.spec, self.key_bytes
        )
        upserted_df = get_upserted_rows(self.rows, self.spec)
        if not is_broadcastable(self.key_bytes):
            return repartition_for_write(unchanged_df.union(upserted_df), partition_by)
        # Unchanged rows are rewritten without a shuffle, so they stay grouped by partition. Changes are skewed
        # toward the latest partition, so range partition them by key to spread the work across tasks.
        return unchanged_df.union(
            repartition_for_write(
                upserted_df, partition_by, self.spec.key if partition_by else ()
            )
        )


class Source(ABC):
    """A readable table. `name` identifies it in the control table and the log."""

    # Whether rereading is expensive or may return different rows. If so, jobs stage the rows once and reuse them.
    read_once = False

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    @abstractmethod
    def spec(self) -> TableSpec:
        """Return the table's current schema and column roles. Raises `TableNotFound` if the table is missing."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows. Raises `TableNotFound` if the table is missing."""

    def read_changes(
        self, version_col: str, after: Bound | None, up_to: Bound | None
    ) -> DataFrame:
        """Return rows with a version in `(after, up_to]`. Null versions are included to avoid silent data loss."""
        return self.read().filter(
            in_range(version_col, after, up_to) | column(version_col).isNull()
        )

    def high_water_mark(self, name: str, floor: Mark | None = None) -> Mark | None:
        """Return the maximum value of a column, with `floor` as a lower bound."""
        return high_water_mark(self.read(), name, floor)

    def row_count(self) -> DataFrame:
        """Return a single row with the exact row count in `row_total`."""
        return self.read().agg(F.count("*").alias("row_total"))

    def reported_row_count(self) -> DataFrame:
        """Like `row_count`, but use storage statistics when available."""
        return self.row_count()


class Target(Source):
    """A writable table that supports one writer at a time.

    Both `replace` and `apply` stage their rows, invisible to readers, before modifying the table. A failure during
    staging leaves the table unchanged. Edits are all-or-nothing, with `finish_write` completing them if necessary.
    """

    # Whether the underlying system handles omitted columns itself, by applying defaults or rejecting the write.
    has_own_defaults = False

    @abstractmethod
    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        before_publish: Callable[[], None] = no_action,
        batch_size: int | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written. Columns missing from `df` get their defaults.

        `before_publish` is called just before the table changes. `batch_size` limits the number of rows per file or
        transaction.
        """

    def load(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        before_publish: Callable[[], None],
        batch_size: int | None,
        after_batch: Callable[[int], None],
    ) -> int:
        """Like `replace`, but targets that commit in batches call `after_batch` with each batch's row count."""
        return self.replace(df, order_by, before_publish, batch_size)

    @abstractmethod
    def apply(self, edits: Edits) -> None:
        """Insert, update and delete rows."""

    def finish_write(self) -> None:
        """Complete an interrupted write. This is a no-op for tables with atomic commits."""

    def read_located(self) -> DataFrame:
        """Return the rows with `LOCATION_COL`, which lets `apply` skip unaffected files or partitions."""
        return self.read().withColumn(LOCATION_COL, lit(0))


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that each task writes few files and very large partitions are split across tasks."""
    if order_by:
        sort_cols = [column(name) for name in [*partition_by, *order_by]]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return df.hint("rebalance", *map(quoted, partition_by)) if partition_by else df


def read_table(
    source: Source,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a source with an optional projection and filter. Both are pushed down to the scan or source database."""
    df = source.read()
    column_names = resolve_names(df.columns if columns is None else columns, df.columns)
    return (df if where is None else df.filter(where)).select(
        *[column(name) for name in column_names]
    )
