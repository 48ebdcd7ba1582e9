"""Tests for the Chosen Path similarity join against a brute-force reference."""

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.llm import similarity
from keepstep.llm.batches import TokenizedTexts
from keepstep.llm.components import connected_components
from keepstep.llm.similarity import (
    JoinOptions,
    drop_near_duplicates,
    assign_similarity_classes,
)
from tests.llm.brute_force import cluster_by_jaccard, split_words
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaab\x00é \n\x0b\x1c", max_size=40), max_size=5))
def test_splits_words_and_hashes_their_full_content(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.strings().to_pylist() == [word.encode() for word in expected]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_classes_and_links_match_brute_force_with_dense_and_oversized_buckets(
    spark, no_broadcasts
):
    base_text = generate_text(1, 100)
    window_words = generate_text(2, 160).split()
    threshold_words = generate_text(3, 54).split()
    texts = [
        *[
            replace_words(base_text, *random.Random(n).sample(range(100), n % 4))
            for n in range(30)
        ],
        *[" ".join(window_words[start : start + 100]) for start in range(0, 60, 10)],
        *[" ".join(threshold_words[:size]) for size in (54, 44, 35)],
        *[f"{generate_text(4, 40)} {generate_text(50 + n, 30)}" for n in range(30)],
        *["one", "ONE\n", "one two", replace_words(generate_text(905, 60_000), 7)],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = check_and_collect_in_order(
        assign_similarity_classes(
            create_corpus_df(spark, rows), JoinOptions(bucket_limit=12)
        ),
        rows,
    )
    expected = [
        (rows[root_index][0], n_links)
        for root_index, n_links in cluster_by_jaccard([text for _, text in rows])
    ]
    assert [(row.class_id, row.n_links) for row in actual] == expected
    assert expected[36:39] == [(36, 1), (36, 1), (38, 0)]


def test_large_cluster_is_compared_via_representatives(spark, monkeypatch):
    base_text = generate_text(1, 60)
    tiled_row_counts = []
    original_in_tiles = similarity._in_tiles
    monkeypatch.setattr(
        similarity,
        "_in_tiles",
        lambda *args: tiled_row_counts.append(args[0].count())
        or original_in_tiles(*args),
    )
    texts = [
        *[f"{base_text} serial{n % 90}" for n in range(100)],
        *[f"{base_text} {generate_text(100 + n, 10)}" for n in range(20)],
        *[f"{base_text} {generate_text(200 + n, 16)}" for n in range(10)],
        *[generate_text(2, 60), f"{generate_text(2, 60)} more"],
    ]
    rows = list(enumerate(texts))
    actual = check_and_collect_in_order(
        assign_similarity_classes(
            create_corpus_df(spark, rows), JoinOptions(bucket_limit=10)
        ),
        rows,
    )
    assert [(row.class_id, row.n_links) for row in actual] == cluster_by_jaccard(texts)
    assert tiled_row_counts == [5]


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    base_text = generate_text(1, 100)
    rows = [
        (5, base_text),
        (3, replace_words(base_text, 9)),
        (3, replace_words(base_text, 9)),
        (None, base_text),
        (4, base_text),
        *make_edge_case_rows(10),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, None, 900, 901, 902, 903, 904, 904, 905]
    )


def test_recall_per_run_exceeds_lsh_banding():
    assert JoinOptions().recall_of_run(10) > 3 * 0.8**10
    assert JoinOptions(threshold=1).recall_of_run(10) == 1


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(1).sample(range(24), 24)
    edges_df = create_df(
        spark, "node int, other int", *zip(nodes, nodes[1:]), (51, 50), (60, 60)
    )
    expected = [*((node, 0) for node in nodes), (50, 50), (51, 50)]
    assert_rows_equal(
        connected_components(edges_df).rows.select("node", "root"), expected
    )


def test_assign_similarity_classes_handles_empty_input(spark):
    assert assign_similarity_classes(create_corpus_df(spark, [])).collect() == []
