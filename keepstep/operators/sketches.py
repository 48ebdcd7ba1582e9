"""Sketch-based approximations for cases where shuffling every key or value would be too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    to_date,
    when,
    xxhash64,
)

from keepstep.functions.bitmaps import bitmap_bit_mask
from keepstep.functions.columns import column, columns
from keepstep.functions.times import seconds_between

# Four keys per 64-bit word and five bits per key give a Bloom filter false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# 2^14 HyperLogLog registers give a standard error of 0.8 percent. Quantile rank error is at most 0.1 percent.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def _bloom_filter_anti_join(
    source_keys: DataFrame, target_keys: DataFrame, num_words: int
) -> DataFrame:
    key_cols = columns(target_keys.columns)
    word_index = pmod(xxhash64(lit("word"), *key_cols), lit(num_words)).alias("__word")
    bit_hash = xxhash64(lit("bits"), *key_cols)
    mask = bitmap_bit_mask(bit_hash)
    for i in range(1, _BITS_PER_KEY):
        mask = mask.bitwiseOR(bitmap_bit_mask(shiftright(bit_hash, 6 * i)))
    bloom_filter = source_keys.groupBy(word_index).agg(bit_or(mask).alias("__bits"))
    joined_df = target_keys.select("*", word_index).join(bloom_filter, "__word", "left")
    return joined_df.filter(coalesce("__bits", lit(0)).bitwiseAND(mask) != mask).select(
        *key_cols
    )


def find_deleted_keys_approx(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return target keys missing from the source. May miss a few, but never returns a key present in the source.

    Source keys are aggregated into a blocked Bloom filter of 64-bit words, and only the filter is joined to the
    target. The filter is a distributed DataFrame, so it does not need to fit on a single machine.
    """
    target_keys = target.select(*columns(key))
    source_keys = source.select(
        *[column(field.name).try_cast(field.dataType) for field in target_keys.schema]
    )
    return _bloom_filter_anti_join(
        source_keys, target_keys, source_keys.count() // _KEYS_PER_WORD + 1
    )


def estimate_change_volume(
    feed: DataFrame, key: str, written_at: str, delivered_at: str
) -> DataFrame:
    """Return exact `deliveries` and approximate `changed_ids`, `lag_p50` and `lag_p95` per delivery `day`.

    Lag is measured in whole seconds from write to delivery. Use these metrics to size batches and the lookback window.
    """
    lag = seconds_between(column(written_at), column(delivered_at)).cast("bigint")
    lag_percentiles = percentile_approx(lag, [0.5, 0.95], _QUANTILE_ACCURACY)
    key_hash = when(column(key).isNotNull(), xxhash64(column(key)))
    return feed.groupBy(to_date(column(delivered_at)).alias("day")).agg(
        count("*").alias("deliveries"),
        hll_sketch_estimate(hll_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS)).alias(
            "changed_ids"
        ),
        lag_percentiles[0].alias("lag_p50"),
        lag_percentiles[1].alias("lag_p95"),
    )
