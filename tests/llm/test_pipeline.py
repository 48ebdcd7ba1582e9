"""End-to-end pipeline tests on a corpus that exercises every stage. The email address is synthetic."""

import pyarrow as pa

import corpus_pipeline
from keepstep.llm.queries import load_tokenizer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df


def run(spark, data_dir, rows: list[tuple]):
    docs_df = create_corpus_df(
        spark,
        [(*row, None, None, None) for row in rows],
        ", lang string, source string, n_chars bigint",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(
        spark, "item_id bigint, text string", (1, generate_text(9, 12))
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(0, 60)
    edge_cases = make_edge_case_rows()
    bodies = [
        generate_text(1, 80),
        f"{generate_text(1, 80)} more",
        "depleted",
        f"{generate_text(3, 60)} {generate_text(9, 12)}",
    ]
    rows = [
        *(
            (n, f"{body}\n{footer}")
            for n, body in enumerate([*bodies, f"{generate_text(4, 60)} ann@a.example"])
        ),
        *edge_cases,
    ]
    actual = sorted(run(spark, tmp_path, rows).collect(), key=lambda row: row.row_no)
    texts = (
        load_tokenizer().decode(pa.array([row.token_ids for row in actual])).to_pylist()
    )
    expected = [
        (0, bodies[0]),
        (4, f"{generate_text(4, 60)} [EMAIL]"),
        edge_cases[4],
        edge_cases[5],
        edge_cases[7],
        edge_cases[9],
    ]
    assert [(row.doc_id, text) for row, text in zip(actual, texts)] == expected
    assert all(
        row.is_lossless and row.n_chars == len(text) for row, text in zip(actual, texts)
    )
    assert all(
        row[name] == "mine"
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name != "token_ids"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []
