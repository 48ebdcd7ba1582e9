"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepstep.llm.bpe import ByteBpe, decode, encode, round_trip
from keepstep.llm.queries import TOKENIZER_FILE, load_tokenizer
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, create_df

TEXT_FRAGMENTS = [
    *"aaa   \n\t's1.é  \x1c\x85\U0001f600中",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "́",
    " ",
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return load_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_encode_matches_reference_tokenizer(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(token_ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=8),
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(tokenizer, library, sequences):
    expected = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in sequences
    ]
    assert (
        tokenizer.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [*make_edge_case_rows(), (1, "a" * 100_001), (2, " " * 50_000)]
    actual = check_and_collect_in_order(
        decode(encode(create_corpus_df(spark, rows), tokenizer), tokenizer),
        rows,
        ["token_ids"],
    )
    texts = [text or "" for _, text in rows]
    assert [row.token_ids for row in actual] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row.decoded for row in actual] == texts


def test_replaces_invalid_utf8_bytes(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        round_trip(malformed_df, tokenizer).select("decoded"), [("a\ufffdb",)]
    )


def test_skips_null_ids_and_handles_empty_input(spark, tokenizer):
    token_ids_df = create_df(
        spark, "token_ids array<bigint>", (None,), ([None, 64, -1],)
    )
    assert_rows_equal(
        decode(token_ids_df, tokenizer).select("decoded"), [("",), ("a",)]
    )
    assert encode(create_corpus_df(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
