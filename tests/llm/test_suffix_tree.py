"""Tests for the distributed suffix tree against an in-memory reference implementation."""

import random
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from keepstep.llm.corpus import saved
from keepstep.llm.suffix_tree import SuffixTreeModel, TreeOptions, _build_token_blocks
from tests.llm.brute_force import SuffixTree
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.support import assert_rows_equal


def phrases(seed: int) -> str:
    """Generate text where the token after 'the' depends on the preceding word and the token after 'any' is independent."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["feed THE cat", "walk the dog", "any", "any", f"rare{seed % 50}"], k=12
        )
    )


def test_scores_match_reference_with_skewed_token_and_no_broadcasts(
    spark, no_broadcasts
):
    train_rows = [
        *((seed, phrases(seed)) for seed in range(80)),
        (80, "hot " * 6000),
        *make_edge_case_rows(3000),
    ]
    eval_rows = [*train_rows, (81, "feed the dog unseen words"), (82, phrases(100))]
    reference = SuffixTree([text for _, text in train_rows], 3, 0.002, 0.01, 0.9)
    model = SuffixTreeModel.fit(
        create_corpus_df(spark, train_rows),
        TreeOptions(min_count=ceil(0.002 * reference.totals[()])),
    )
    assert ("the", "feed") in reference.retained and (
        "any",
        "any",
        "any",
    ) not in reference.retained
    assert (model.n_contexts, model.train_tokens) == (
        len(reference.retained),
        reference.totals[()],
    )
    assert_rows_equal(
        model.score(create_corpus_df(spark, eval_rows)),
        [(doc_id, *reference.score(text)) for doc_id, text in eval_rows],
    )


def test_context_seen_twice_is_a_candidate_regardless_of_corpus_size(spark):
    rare_texts = [
        "red fox runs",
        "red fox runs",
        "old fox sleeps",
        "old fox sleeps",
        *map(phrases, range(40)),
    ]
    train_texts = [*rare_texts, *["filler " * 5000] * 100]
    reference = SuffixTree(train_texts, 3, 0, 0.01, 0.9)
    eval_rows = list(enumerate([*rare_texts, "red fox sleeps", phrases(100)]))
    assert ("fox", "red") in reference.retained
    model = SuffixTreeModel.fit(create_corpus_df(spark, list(enumerate(train_texts))))
    assert_rows_equal(
        model.score(create_corpus_df(spark, eval_rows)),
        [(doc_id, *reference.score(text)) for doc_id, text in eval_rows],
    )
    assert model.n_contexts == len(reference.retained)


def test_smoothed_distribution_sums_to_one_for_each_state():
    reference = SuffixTree([phrases(seed) for seed in range(80)], 3, 0.002, 0.01, 0.9)
    for state in reference.retained:
        assert sum(
            reference.chance(state, token)
            for token in [*reference.counts[()], "unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark):
    model = SuffixTreeModel.fit(create_corpus_df(spark, []))
    assert_rows_equal(
        model.score(create_corpus_df(spark, [(1, "a b"), (2, None)])),
        [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)],
    )
    assert model.score(create_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize(("depth", "min_divergence"), [(3, 0.01), (1, 0.01), (4, -0.1)])
def test_scores_match_reference_with_multiple_shards(
    spark, monkeypatch, depth, min_divergence
):
    monkeypatch.setattr("keepstep.llm.suffix_tree._SHARD_TOKENS", 256)
    train_texts = [
        *map(phrases, range(90)),
        "hot " * 400,
        *[None] * 150,
        *["any"] * 150,
    ]
    eval_rows = [
        *enumerate(train_texts),
        *[(None, phrases(3))] * 3,
        (1, "unseen " * 2000),
        (1, phrases(100)),
    ]
    reference = SuffixTree(train_texts, depth, 0, min_divergence, 0.9)
    options = TreeOptions(depth, 2, min_divergence)
    with SuffixTreeModel.fit(
        create_corpus_df(spark, list(enumerate(train_texts))), options
    ) as model:
        assert len(model.branches) > 1 and len(model.layout.trunk) > 5
        assert model.n_contexts == len(reference.retained)
        assert_rows_equal(
            model.score(create_corpus_df(spark, eval_rows)),
            [(doc_id, *reference.score(text)) for doc_id, text in eval_rows],
        )


def test_does_not_materialize_text_or_per_token_rows(spark, monkeypatch):
    saved_results = []

    def saved_spy(df, **metrics):
        saved_results.append(saved(df, **metrics))
        return saved_results[-1]

    monkeypatch.setattr("keepstep.llm.suffix_tree.saved", saved_spy)
    docs = create_corpus_df(
        spark, [(n, " ".join(map(phrases, range(n, n + 30)))) for n in range(20)]
    )
    with SuffixTreeModel.fit(docs) as model:
        assert model.score(docs).count() == 20
    assert max(result.count for result in saved_results) == 20
    assert not any("text" in result.rows.columns for result in saved_results)


def test_shuffle_payload_is_under_ten_bytes_per_common_token_with_context(spark):
    rng = random.Random(0)
    words = [f"word{n}" for n in range(300)]
    docs = create_corpus_df(
        spark, [(n, " ".join(rng.choices(words, k=500))) for n in range(20)]
    )
    with SuffixTreeModel.fit(docs) as model:
        blocks = _build_token_blocks(
            docs.select("text"), model.layout, range(model.layout.shards)
        ).drop("key")
        assert (
            sum(
                blocks.select(*[F.sum(length(name)) for name in blocks.columns]).first()
            )
            < 10 * model.train_tokens
        )


def test_distinguishes_tokens_differing_only_in_trailing_byte_length_or_chunk_order(
    spark,
):
    # The tokens and their control characters are synthetic test data.
    known = [
        "x" * size + suffix for size in range(26) for suffix in ("", "\0", "é")
    ] + ["a" * 8 + "b" * 8 + "c" * 8]
    unknown = [
        "x" * size + suffix
        for size in range(26)
        for suffix in ("y", "\0\0", "É", "\x08", "\x0e", "\x1f")
    ]
    unknown += ["a" * 8 + "c" * 8 + "b" * 8, "b" * 8 + "a" * 8 + "c" * 8, "."]
    train_texts = [
        " ".join(known),
        "\t\n\x0b\x0c\r".join(known).replace("x", "X"),
        " \n",
    ]
    reference = SuffixTree(train_texts, 3, 0, 0.01, 0.9)
    eval_rows = list(enumerate([*train_texts, *known, *unknown]))
    with SuffixTreeModel.fit(
        create_corpus_df(spark, list(enumerate(train_texts)))
    ) as model:
        assert_rows_equal(
            model.score(create_corpus_df(spark, eval_rows)),
            [(doc_id, *reference.score(text)) for doc_id, text in eval_rows],
        )
