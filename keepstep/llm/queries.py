"""Queries that run each operator on the tables in a directory and return a compact report with one row per document.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text) and `labels` (doc_id,
quality). Texts and lists are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from keepstep.llm.arrays import covered
from keepstep.llm.bpe import ByteBpe, round_trip
from keepstep.llm.corpus import text_or_empty
from keepstep.llm.decontamination import find_contamination
from keepstep.llm.personal_data import PATTERN_KINDS
from keepstep.llm.quality_rules import evaluate_quality
from keepstep.llm.repeats import remove_repeats
from keepstep.llm.rule_ensemble import RuleEnsemble
from keepstep.llm.sanitisation import GENERALISED, REMOVED, find_disclosures
from keepstep.llm.similarity import assign_similarity_classes
from keepstep.llm.suffix_tree import SuffixTreeModel

TOKENIZER_FILE = "byte_bpe_50k.json"

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _size(values: Column | str) -> Column:
    return size(values).cast("long")


def _is_holdout(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what remains of each document after removing duplicated 200-byte substrings."""
    return remove_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        covered(col("removed")).alias("n_removed"),
        _size("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and link count at Jaccard similarity 0.8 on five-word shingles."""
    return assign_similarity_classes(_read_documents(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, filter outcome and amount of per-source boilerplate removed."""
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability under a suffix tree model trained on a 90% split."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_holdout(10)
    with SuffixTreeModel.fit(docs.filter(~held_out)) as model:
        scores = model.score(docs)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    return round_trip(_read_documents(spark, sf_dir), load_tokenizer()).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the spans of each document's PII and of the terms that disclose it, formatted as kind:start:end."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def spans_to_csv(*kinds: str) -> Column:
        return array_join(concat(*map(format_spans, kinds)), ",")

    return find_disclosures(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *[_size(format_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(spans_to_csv(*PATTERN_KINDS), 256).alias("base_sha256"),
        spans_to_csv(*PATTERN_KINDS, GENERALISED, REMOVED).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's probability of good quality, using a rule ensemble trained on 80% of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_holdout(5)
    scored = RuleEnsemble.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
