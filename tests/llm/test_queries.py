"""Tests for the report queries on the sf0.01 dataset against brute-force references."""

import os
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keepstep.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support import assert_rows_equal, get_data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return str(get_data_root() / "sf0.01")


@pytest.fixture(scope="module")
def given(folder) -> dict[str, list]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()


def test_repeat_removal(spark, folder, given):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            given["doc_id"],
            given["text"],
            brute_force.remove_repeated_spans(given["text"], 200),
        )
    ]
    assert_rows_equal(queries.repeat_removal(spark, folder), expected)


def test_near_duplicate_classes(spark, folder, given):
    doc_ids = given["doc_id"]
    classes = brute_force.cluster_by_jaccard(given["text"])
    expected = [
        (doc_id, doc_ids[root_index], n_links)
        for doc_id, (root_index, n_links) in zip(doc_ids, classes)
    ]
    assert_rows_equal(queries.near_duplicate_classes(spark, folder), expected)


def test_quality_verdicts(spark, folder, given):
    clean_texts = brute_force.remove_boilerplate(
        given["text"], given["source"], most=3, share=0.005
    )
    expected = []
    for doc_id, text, clean_text in zip(given["doc_id"], given["text"], clean_texts):
        metrics = brute_force.text_measures(text)
        n_words = metrics[0]
        n_remaining = len(brute_force.split_words(clean_text))
        failed = n_words < 50 or 100 * metrics[-1] > 50 * n_words
        depleted = n_remaining < n_words and (
            n_remaining < 20 or n_remaining < 0.3 * n_words
        )
        expected.append(
            (
                doc_id,
                *metrics,
                failed,
                not failed and not depleted,
                depleted,
                n_words - n_remaining,
            )
        )
    assert_rows_equal(
        queries.quality_verdicts(spark, folder).drop("n_removed_lines"), expected
    )


def test_benchmark_overlap(spark, folder, given):
    items = list(
        zip(*pq.read_table(f"{folder}/benchmark.parquet").to_pydict().values())
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            given["doc_id"],
            brute_force.find_benchmark_overlaps(given["text"], items, 10),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlap(spark, folder).drop("longest_match"), expected
    )


def test_token_round_trip(spark, folder, given):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encodings = reference_tokenizer.encode_batch(
        given["text"], add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(text),
        )
        for doc_id, text, encoding in zip(given["doc_id"], given["text"], encodings)
    ]
    assert_rows_equal(queries.token_round_trip(spark, folder), expected)


def test_personal_data_spans(spark, folder, given):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, folder).collect()
    }
    assert sorted(rows_by_id) == given["doc_id"]
    for doc_id, text in zip(given["doc_id"], given["text"]):
        spans = brute_force.personal_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(serialized_spans))
        assert rows_by_id[doc_id].spans.startswith(serialized_spans) and bool(
            rows_by_id[doc_id].spans
        ) == bool(spans)


def test_language_model_scores(spark, folder, given):
    held_out_mask = [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in given["doc_id"]
    ]
    unigram_model = brute_force.SuffixTree(
        [
            text
            for text, is_held_out in zip(given["text"], held_out_mask)
            if not is_held_out
        ],
        0,
        0,
        0,
        0,
    )
    actual = sorted(queries.language_model_scores(spark, folder).collect())
    assert [row.doc_id for row in actual] == given["doc_id"]
    for row, text, is_held_out in zip(actual, given["text"], held_out_mask):
        n_tokens, n_known, base_score, _ = unigram_model.score(text)
        assert row[1:6] == (
            is_held_out,
            n_tokens,
            n_known,
            unigram_model.totals[()],
            pytest.approx(base_score, rel=1e-9),
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_quality_scores_are_accurate_on_held_out_documents(spark, folder, given):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert sorted(rows_by_id) == given["doc_id"]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in rows_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if rows_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == label
        ]
        assert predictions.count(label) >= (0.97 if label else 0.6) * len(predictions)
