"""Tests for batching, pagination and other order-dependent operators against a plain Python sort."""

import random
from bisect import bisect_left
from decimal import Decimal
from itertools import groupby

import pytest

from keepstep import Mark
from keepstep.operators.batches import (
    compute_batch_ranges,
    get_keyset_page,
    assign_batch_numbers,
    compute_batch_boundaries,
)
from keepstep.operators.ordering import (
    BUCKET_COL,
    with_bucket,
    split_skewed_groups,
    with_previous_row,
)
from tests.support import assert_rows_equal, create_df


def create_single_column_df(spark, schema: str, values):
    return create_df(spark, schema, *[(value,) for value in values])


def test_pending_versions_are_split_into_fixed_size_batches(spark):
    df = create_single_column_df(spark, "v bigint", [34, 3, 21, 5, None, 13, 8])
    assert_rows_equal(
        compute_batch_ranges(df, "v", [2], after=3),
        [(2, 1, 5, 8, 2), (2, 2, 13, 21, 2), (2, 3, 34, 34, 1)],
    )
    assert_rows_equal(compute_batch_ranges(df, "v", [2], after=34), [])
    assert compute_batch_boundaries(df, "v", 2) == [Mark("5"), Mark("13")]
    with pytest.raises(ValueError, match="at least 1"):
        compute_batch_ranges(df, "v", [0])


def test_ties_share_a_batch_and_batch_numbers_are_consecutive(spark):
    values = sorted([50] * 200 + random.Random(1).choices(range(100), k=400))
    expected = []
    for size in (1, 7, 64):
        batches = [
            list(batch)
            for _, batch in groupby(
                values, lambda value: bisect_left(values, value) // size
            )
        ]
        expected += [
            (size, number, batch[0], batch[-1], len(batch))
            for number, batch in enumerate(batches, 1)
        ]
    assert_rows_equal(
        compute_batch_ranges(
            create_single_column_df(spark, "v int", values), "v", [1, 7, 64]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("schema", "keys"),
    [
        ("k bigint", [n**5 for n in range(-40, 60)]),
        ("k string", [f"é{n} " for n in range(100)]),
        ("k string", [f'"\\{n}\n' for n in range(100)]),
        ("k binary", [bytes([n * 5 % 256, n]) for n in range(100)]),
        (
            "k decimal(38,10)",
            [Decimal(10**17) + Decimal(n).scaleb(-10) for n in range(100)],
        ),
    ],
)
def test_batches_and_pages_follow_key_order(spark, schema, keys):
    df, keys = create_single_column_df(
        spark, schema, random.Random(2).sample(keys, len(keys))
    ), sorted(keys)
    assert_rows_equal(
        assign_batch_numbers(df, "k", 30),
        [(key, index // 30 + 1) for index, key in enumerate(keys)],
    )
    for start, size in ((0, 1), (0, 45), (10, 13), (95, 20), (100, 5)):
        page_df = get_keyset_page(df, "k", keys[start - 1] if start else None, size)
        assert_rows_equal(page_df, [(key,) for key in keys[start : start + size]])


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 500])
def test_bucket_equals_number_of_boundaries_below_value(spark, count):
    boundaries = list(range(0, 2 * count, 2))
    values = range(-1, 2 * count + 1)
    bucketed_df = with_bucket(
        create_single_column_df(spark, "v int", values).repartition(2), "v", boundaries
    )
    assert_rows_equal(
        bucketed_df.select("v", BUCKET_COL),
        [(value, bisect_left(boundaries, value)) for value in values],
    )


def test_previous_row_is_found_across_buckets(spark):
    groups = random.Random(3).choices(["hot"] * 20 + ["rare", None, "a", "b"], k=300)
    previous_by_group, expected = {}, []
    for index, group in enumerate(groups):
        expected.append((group, index, previous_by_group.get(group)))
        previous_by_group[group] = (index,)
    df = create_df(spark, "g string, place int", *[row[:2] for row in expected])
    assert_rows_equal(with_previous_row(df, "g", "place", ["place"]), expected)


def test_only_skewed_groups_are_split(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS g")
    bucket_counts_df = (
        split_skewed_groups(df, "g", "id")
        .select("g", BUCKET_COL)
        .distinct()
        .groupBy("g")
        .count()
    )
    assert_rows_equal(bucket_counts_df.filter("count > 1").select("g"), [(-1,)])
