"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "text_key",
    "start",
    "count",
    "node",
    "level",
    "spans",
    "score",
    "kept",
    "n_words",
    "token_ids",
    "a.b c",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with IDs from 900: nulls, empty and long texts, a duplicate row and a reused ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\n"),
        (None, None),
        (None, generate_text(900, 60)),
        (903, generate_text(903, 60)),
        (903, generate_text(903, 60)),
        (904, generate_text(904, 60)),
        (904, "Ünï \U0001f600 \x00 İ x"),
        (905, generate_text(905, long_text_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, ...) tuples, adding a `row_no` index and the conflicting columns."""
    indexed_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    return with_conflicting_columns(
        create_df(
            spark,
            f"row_no int, doc_id bigint, text string{extra_schema}",
            *indexed_rows,
        ).coalesce(2)
    )


def check_and_collect_in_order(
    result_df: DataFrame, input_rows: Sequence, replaced: Sequence[str] = ()
) -> list:
    """Collect rows in input order, asserting that all rows and any conflicting columns not in `replaced` are intact."""
    result_rows = sorted(result_df.collect(), key=lambda row: row.row_no)
    assert [row.row_no for row in result_rows] == list(range(len(input_rows)))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        (row[name] == "mine") != (name in replaced)
        for row in result_rows
        for name in CONFLICTING_COLUMNS
    )
    return result_rows
