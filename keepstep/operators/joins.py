"""Skew-aware joins, and broadcast hints based on measured data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from keepstep.functions.columns import column, columns

BROADCAST_LIMIT_BYTES = 64 * 2**20
_TINY_TABLE_BYTES = 2**20

# Keys below this fraction of the rows are left to Spark's adaptive (AQE) skew join handling.
_HOT_KEY_FRACTION = 0.01
_MAX_HOT_KEYS = int(1 / _HOT_KEY_FRACTION)
_MAX_SPLITS_PER_KEY = 512
_SPLITS_PER_GROUP = 32

_SALT, _FACTS = "__salt", "__facts"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_splits_per_hot_key(spark: SparkSession) -> int:
    """Return the splits per hot key: more than the shuffle partitions (up to a cap), so hashing balances the load."""
    return min(_MAX_SPLITS_PER_KEY, 4 * get_shuffle_partitions(spark))


def approx_frequent_values(value: Column) -> Column:
    """Build an aggregate that returns an array of heavy hitters, estimated with a small top-k sketch."""
    top_k = call_function(
        "approx_top_k", value, lit(_MAX_HOT_KEYS), lit(3 * _MAX_HOT_KEYS)
    )
    return F.filter(
        top_k, lambda entry: entry["count"] > count("*") * _HOT_KEY_FRACTION
    )["item"]


def is_broadcastable(size_bytes: int | None) -> bool:
    """Return whether the measured size is within the broadcast limit, or False if the size is unknown."""
    return size_bytes is not None and size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Otherwise leave `rows` to a shuffle join."""
    return broadcast(rows) if is_broadcastable(size_bytes) else rows


def _join_without_left_broadcast(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join so that Spark may broadcast `table` but never `rows`.

    Spark estimates the size of `rows` from compressed files, which is too low after parsing or exploding. Only an
    inner join could broadcast that side, so it is rewritten as a left join that then drops the unmatched rows.
    """
    if how != "inner":
        return rows.join(table, list(on), how)
    payload = struct(*columns(name for name in table.columns if name not in on))
    joined = rows.join(
        table.select(*columns(on), payload.alias(_FACTS)), list(on), "left"
    )
    # With a plain filter, the optimizer would convert this back to an inner join. A generator prevents that.
    matched = when(column(_FACTS).isNotNull(), array(column(_FACTS)))
    return joined.select("*", inline(matched)).drop(_FACTS)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    # The salt is deterministic, so a retried task sends each row to the same partition.
    # It is never null, but without the coalesce Spark evaluates it a second time for a null check.
    salted = rows.withColumn(
        _SALT, coalesce(pmod(F.hash(*spread_by), num_salts), lit(0))
    )
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return _join_without_left_broadcast(salted, replicated, [*on, _SALT], how).drop(
        _SALT
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to group-level attributes, such as a database's columns to that database's metadata.

    Every group is salted with a hash of `spread_by`, and its attributes are replicated for each salt. This needs
    no extra scan and is cheap when there are far fewer groups than rows.
    """
    num_salts = min(_SPLITS_PER_GROUP, get_shuffle_partitions(rows.sparkSession))
    return _salted_join(rows, groups, on, spread_by, how, lit(num_salts))


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    *,
    table_bytes: int | None = None,
    keys_from: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a potentially large lookup table, salting the hot keys in `rows` to avoid skew.

    One scan of the `on` columns detects the hot keys, and only those are salted with a hash of `spread_by`.

    Args:
        table_bytes: Measured size of `table`. A small table is broadcast, so `rows` is not shuffled.
        keys_from: A DataFrame with roughly the same keys as `rows` that is cheaper to scan.
        also_on: Additional join keys, ignored for hot key detection.
    """
    if is_broadcastable(table_bytes):
        return rows.join(broadcast(table), [*on, *also_on], how)
    key_hash = xxhash64(*on)
    hot_keys = (
        (rows if keys_from is None else keys_from)
        .agg(approx_frequent_values(key_hash))
        .first()[0]
    )
    if not hot_keys:
        return _join_without_left_broadcast(rows, table, [*on, *also_on], how)
    num_salts = when(
        key_hash.isin(hot_keys), get_splits_per_hot_key(rows.sparkSession)
    ).otherwise(1)
    return _salted_join(rows, table, [*on, *also_on], spread_by, how, num_salts)


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    *,
    table_bytes: int,
    **options,
) -> DataFrame:
    """Join like `look_up`, but force a sort-merge join unless `table` is tiny, regardless of Spark's size estimate.

    This avoids broadcasting through the driver. Use it for joins that run in every iteration of a loop, and for
    tables with many narrow rows, whose hash table takes several times their measured size.
    """
    if table_bytes <= _TINY_TABLE_BYTES:
        return look_up(
            rows, table, on, spread_by, how, table_bytes=table_bytes, **options
        )
    return look_up(rows, table.hint("merge"), on, spread_by, how, **options)
