"""Tests for benchmark contamination and longest-match search against a brute-force reference."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.llm.decontamination import (
    SuffixArray,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.llm.brute_force import find_benchmark_overlaps
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

WORD_ID_SEQUENCES = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=25).map(
    lambda word_ids: [*word_ids, 0]
)


def benchmark(spark, *items: tuple):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", *items)
    )


@settings(deadline=None, database=None)
@given(WORD_ID_SEQUENCES, WORD_ID_SEQUENCES)
def test_suffix_array_search_finds_all_ngram_occurrences(train_ids, test_ids):
    index = SuffixArray(np.array(train_ids))
    actual = {
        (length, test_start, train_start)
        for length, *matches in index.search(np.array(test_ids))
        for test_start, low, high in zip(*matches)
        for train_start in index.order[low:high]
    }
    assert actual == {
        (length, test_start, train_start)
        for test_start in range(len(test_ids))
        for length in range(1, test_ids.index(0, test_start) - test_start + 1)
        for train_start in range(len(train_ids))
        if train_ids[train_start : train_start + length]
        == test_ids[test_start : test_start + length]
    }


def test_contamination_matches_brute_force_with_edge_cases_and_multi_block_benchmark(
    spark, no_broadcasts
):
    rng = random.Random(2)
    item_words = generate_text(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, "Two, WORDS"),
        (None, "ünï"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "a " * 15),
        (6, " ".join(rng.choices("xy", k=40))),
        (7, generate_text(905, 60_000)[-200:]),
    ]
    texts = [
        " ".join(item_words[3:12]),
        "Before-" + "_".join(item_words[3:17]) + "\nafter",
        "two words two",
        "ÜNÏ ünï",
    ]
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "A " * 50_000,
        " ".join(rng.choices("xy", k=400)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    flagged_df = find_contamination(
        create_corpus_df(spark, rows), benchmark(spark, *items), block_bytes=500
    )
    actual = check_and_collect_in_order(flagged_df, rows, ["n_words"])
    expected = find_benchmark_overlaps([text for _, text in rows], items, 10)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    assert [row.contaminated for row in actual] == [
        n_hit > 0 for _, n_hit, _ in expected
    ]
    assert [row.longest_match for row in actual[:7]] == [
        0,
        14,
        2,
        1,
        0,
        0,
        15,
    ] and actual[1].passages == [(1, 15, 1)]


def test_finds_first_occurrence_of_longest_match_per_benchmark_suffix(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (None, "a b c"),
            (7, "z a b c a b c"),
            (9, "a b c"),
            (8, "d"),
            (2, "c e"),
            (3, None),
        ],
    )
    expected = [(1, 0, 3, 7, 1), (1, 1, 2, 7, 2), (1, 2, 1, 2, 0), (1, 3, 1, 8, 0)]
    assert_rows_equal(
        find_longest_matches(docs_df, benchmark(spark, (1, "a b c d unseen"))), expected
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows(10))
    assert_rows_equal(decontaminate(docs_df, benchmark(spark)), docs_df)
    assert (
        find_contamination(
            create_corpus_df(spark, []), benchmark(spark, (1, "a"))
        ).collect()
        == []
    )
