"""Corpus preprocessing: quality filtering, deduplication, benchmark decontamination, PII masking and BPE tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the `documents` schema. Usage: spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from keepstep import build_session
from keepstep.llm.bpe import round_trip
from keepstep.llm.corpus import saved, text_or_empty
from keepstep.llm.decontamination import decontaminate
from keepstep.llm.quality_rules import filter_by_quality
from keepstep.llm.queries import load_tokenizer, read_table
from keepstep.llm.sanitisation import sanitise
from keepstep.llm.similarity import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lose too much content."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, and generalise or remove terms that could reveal it."""
    return sanitise(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids`. `is_lossless` indicates whether decoding reproduces the original text."""
    metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == text_or_empty(),
    }
    return (
        round_trip(docs, load_tokenizer()).withColumns(metrics).drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet in shared storage."""
    (_, first_stage), *remaining_stages = STAGES
    checkpoint = saved(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        with checkpoint:
            checkpoint = saved(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
