"""Tests for packed shuffle blocks and the related hash lookups."""

import numpy as np
import pyarrow as pa
import pytest

from keepstep.llm.blocks import (
    block_sizes,
    by_key,
    build_code_table,
    dictionary_encode_blocks,
    decoded,
    distinct,
    find_hashes,
    unpack_field,
    unpack_counts,
    downcast_counts,
    factorize_hashes,
    pack_blocks,
)
from tests.support import get_query_plan

NEAR_EQUAL_HASHES = np.array(
    [2**63 + 3, 2**63 + 1, 7, 2**63 + 3, 2**63 + 2, 2**63 + 1], np.uint64
)


def test_distinguishes_hashes_differing_only_in_low_bits():
    unique_indices, codes = distinct(NEAR_EQUAL_HASHES)
    assert (NEAR_EQUAL_HASHES[unique_indices].tolist(), codes.tolist()) == (
        sorted(set(NEAR_EQUAL_HASHES.tolist())),
        [3, 1, 0, 3, 2, 1],
    )
    assert find_hashes(NEAR_EQUAL_HASHES, NEAR_EQUAL_HASHES[:2]).tolist() == [
        0,
        1,
        -1,
        0,
        -1,
        1,
    ]
    assert find_hashes(NEAR_EQUAL_HASHES, NEAR_EQUAL_HASHES[:0]).tolist() == [-1] * 6


@pytest.mark.parametrize("size", [0, 1, 60_000])
def test_factorize_and_find_hashes_handle_slot_collisions(size):
    hashes = np.random.default_rng(0).integers(2**50, size=size, dtype=np.uint64)
    repeated = np.concatenate([hashes, hashes[::3]])
    unique_indices, codes = factorize_hashes(repeated)
    assert (
        len(unique_indices) == size
        and repeated[unique_indices][codes].tolist() == repeated.tolist()
    )
    assert find_hashes(hashes, hashes[::2]).tolist() == [
        -1 if i % 2 else i // 2 for i in range(size)
    ]


def test_dictionary_encodes_only_common_hashes():
    common = [5 << 48, 2**64 - 1]
    rare = [(5 << 48) + 1, 6 << 48, 7, 0]
    hashes = np.array([*rare, *common, *common, *rare], np.uint64)
    code_table = build_code_table(np.array([*common, 7], np.uint64))
    blocks = dictionary_encode_blocks(
        pack_blocks(np.arange(12) // 4, {"word": hashes}), ["word"], code_table
    )
    assert unpack_field(blocks, "rare_word").tolist() == rare * 2
    assert (
        decoded(blocks.take([1, 2, 0]), "word", code_table).tolist()
        == common * 2 + rare * 2
    )


def test_unpacks_mixed_width_counts_in_one_group():
    counts = [[1, 255], [256], [2**40, 0, 3], [70_000, 2], [4]]
    blocks = pa.concat_tables(
        pack_blocks(
            np.zeros(len(batch)),
            {
                "cell": NEAR_EQUAL_HASHES[: len(batch)],
                "count": downcast_counts(np.array(batch)),
            },
        )
        for batch in counts
    )
    assert block_sizes(blocks, "count", np.uint8).tolist() == [2, 2, 24, 8, 1]
    assert (
        unpack_counts(blocks, "count", block_sizes(blocks, "cell")).tolist()
        == np.concatenate(counts).tolist()
    )


def test_cogroup_by_key_shuffles_each_side_once(spark):
    left, right = (
        by_key(spark.range(size).selectExpr("int(id) AS key"), 40) for size in (30, 40)
    )
    cogrouped_df = left.cogroup(right).applyInArrow(
        lambda left_table, right_table: right_table, "key int"
    )
    assert get_query_plan(cogrouped_df, "simple").count("Exchange") == 2
    assert sorted(row.key for row in cogrouped_df.collect()) == list(range(40))
