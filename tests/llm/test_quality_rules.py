"""Tests for text metrics, boilerplate removal and rule-based quality filtering."""

import re

from keepstep.llm.quality_rules import (
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.brute_force import text_measures, remove_boilerplate
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_query_plan

FOOTER = generate_text(1, 60)
NOTICE = generate_text(2, 6)
ROWS = [
    *[
        (n, f"{generate_text(10 + n, 60)}\n--\n{FOOTER.replace('a', 'A,', n)} {n}", "a")
        for n in range(3)
    ],
    (3, f"{FOOTER}\nlittle else", "a"),
    (4, f"{FOOTER}\nanother host", "b"),
    *[
        (5 + n, f"{NOTICE}\n{generate_text(20 + n, 60)}\n{NOTICE}", "b")
        for n in range(3)
    ],
    *[(8 + n, f"{NOTICE}\n{generate_text(30 + n, 60)}", None) for n in range(4)],
    *[(12 + n, generate_text(40, 50), "a") for n in range(5)],
    (17, generate_text(41, 49), "a"),
    (
        18,
        f"{generate_text(42, 15)} {generate_text(43, 30)} {generate_text(42, 15)}",
        "a",
    ),
    (19, "# | a a\n \n \n" * 20_000, "a"),
    *[(*row, None) for row in make_edge_case_rows()],
]


def test_counts_lines_per_host_ignoring_duplicates(spark, no_broadcasts):
    evaluated_df = evaluate_quality(create_corpus_df(spark, ROWS, ", source string"))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(evaluated_df))
    actual, (_, texts, hosts) = check_and_collect_in_order(
        evaluated_df, ROWS, replaced=["kept", "n_words"]
    ), zip(*ROWS)
    metrics = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in actual
    ]
    assert metrics == list(map(text_measures, texts))
    assert [row.clean_text for row in actual] == remove_boilerplate(
        texts, hosts, most=3, share=0.005
    )
    assert [row.doc_id for row in actual if row.n_removed_lines] == [
        0,
        1,
        2,
        3,
        8,
        9,
        10,
        11,
    ]
    assert [row.doc_id for row in actual if row.depleted] == [3]
    assert [row.doc_id for row in actual if not row.kept] == [
        3,
        17,
        19,
        900,
        901,
        902,
        None,
        904,
    ]


def test_boilerplate_must_also_exceed_max_line_share(spark):
    rows = [
        (n, f"{NOTICE if n < 4 else FOOTER}\n{generate_text(n + 3, 60)}", "a", None)
        for n in range(10)
    ]
    docs_df = create_corpus_df(spark, rows, ", site string, n_chars bigint")
    filtered_df = filter_by_quality(
        docs_df, "site", QualityThresholds(max_line_share=0.4)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [text.removeprefix(f"{FOOTER}\n") for _, text, _, _ in rows]
    assert [
        (row.text, row.n_chars) for row in check_and_collect_in_order(filtered_df, rows)
    ] == [(text, len(text)) for text in expected]


def test_removes_boilerplate_from_large_host(spark, any_join_strategy):
    texts = [
        f"{FOOTER if n < 4 else NOTICE if n < 7 else ''}\n{generate_text(n + 3, 5)}"
        for n in range(1000)
    ]
    rows = [
        *((n, text, "large") for n, text in enumerate(texts)),
        (1000, texts[0], "other"),
    ]
    actual = check_and_collect_in_order(
        evaluate_quality(create_corpus_df(spark, rows, ", source string")),
        rows,
        replaced=["kept", "n_words"],
    )
    assert [row.doc_id for row in actual if row.n_removed_lines] == [0, 1, 2, 3]
    assert [row.doc_id for row in actual if row.depleted] == [0, 1, 2, 3]
    assert [row.doc_id for row in actual if row.kept] == [1000]


def test_evaluate_quality_handles_empty_input(spark):
    assert (
        evaluate_quality(create_corpus_df(spark, [], ", source string")).collect() == []
    )
