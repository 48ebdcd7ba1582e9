"""An as-of join that runs in a single sorted pass and stays parallel under key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when, xxhash64

from keepstep.operators.joins import approx_frequent_values, get_splits_per_hot_key
from keepstep.operators.ordering import BUCKET_COL, with_bucket, quantile_boundaries


def as_of_join(
    df: DataFrame, key_col: str, time_col: str, candidate: Column, salt_by: str
) -> DataFrame:
    """Add `latest`: the maximum `candidate` among rows with the same key and a strictly earlier time, or null.

    `df` holds both sides of the join, with a null `candidate` on probe-only rows. `time_col` must be a non-null
    integer column, and candidates must sort by it first. Hot keys are split into time buckets, and the maximum from
    earlier buckets is carried forward. Rows with equal times never match, so large groups of them are also salted.
    """
    num_splits = get_splits_per_hot_key(df.sparkSession)
    key_hash = xxhash64(key_col)
    hot_keys, boundaries = df.agg(
        approx_frequent_values(key_hash), quantile_boundaries(time_col, num_splits)
    ).first()

    def max_preceding(
        value: Column, order_col: str, *partition_cols: Column | str
    ) -> Column:
        return F.max(value).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    if not hot_keys:
        return df.withColumn("latest", max_preceding(candidate, time_col, key_col))
    # A frequent time value is one of the quantile boundaries, and each boundary gets its own bucket.
    is_hot = key_hash.isin(hot_keys)
    is_boundary = col(time_col).isin(boundaries)
    bucketed_df = with_bucket(df, time_col, boundaries).withColumns(
        {
            BUCKET_COL: when(
                is_hot, 2 * col(BUCKET_COL) + is_boundary.cast("int")
            ).otherwise(0),
            "__salt": when(
                is_hot & is_boundary, pmod(F.hash(salt_by), lit(num_splits))
            ).otherwise(0),
        }
    )
    # Safe to broadcast: there are at most 100 hot keys, each with at most 1,024 buckets.
    bucket_max_df = (
        bucketed_df.filter(is_hot)
        .groupBy(key_col, BUCKET_COL)
        .agg(F.max(candidate).alias("best"))
    )
    carry_forward_df = broadcast(
        bucket_max_df.select(
            key_col,
            BUCKET_COL,
            max_preceding(col("best"), BUCKET_COL, key_col).alias("__carried"),
        )
    )
    within_bucket_df = bucketed_df.withColumn(
        "__inside", max_preceding(candidate, time_col, key_col, BUCKET_COL, "__salt")
    )
    latest = coalesce("__inside", "__carried").alias("latest")
    return within_bucket_df.join(
        carry_forward_df, [key_col, BUCKET_COL], "left"
    ).select(*df.columns, latest)
