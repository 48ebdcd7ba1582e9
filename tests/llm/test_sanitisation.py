"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import random
import re

from pyspark.sql.functions import col

from keepstep.llm.corpus import saved
from keepstep.llm.personal_data import find_pii_spans
from keepstep.llm.sanitisation import DisclosurePolicy, find_disclosures, sanitise
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
)
from tests.support import create_df, get_query_plan

TEXT_FRAGMENTS = [
    *"a@._+- (1é\U0001f600",
    "b.c",
    "x@y.z",
    "10.0.",
    "255.",
    "256",
    "007",
    "4111 1111-1111 1111",
    "+1 555 0100",
]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(4)
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(400)),
    ]
    expected = {text: sorted(brute_force.personal_spans(text)) for text in texts}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    expected |= {
        "1" * 200_000 + "@": [],
        "x@" + "a." * 100_000: [("email", 0, 200_001)],
    }
    actual = (
        create_df(spark, "text string", *zip(expected))
        .select("text", find_pii_spans(col("text")))
        .collect()
    )
    assert {
        text: sorted((span.kind, span.start, span.end) for span in spans)
        for text, spans in actual
    } == expected


def test_generalises_or_removes_quasi_identifiers(spark, no_broadcasts):
    padding, emoji = " " * 300, "\U0001f600"
    cases = [
        *[
            (f"{n} the Quorn Øyxel ann@a.example", f"{n} the quo… [REMOVED] [EMAIL]")
            for n in "ab"
        ],
        (
            f"{emoji} QUORN{padding}ANN@a.example the øyxel, quorn",
            f"{emoji} quo…{padding}[EMAIL] the [REMOVED], quo…",
        ),
        *[("the twice 10.0.0.1", "the twi… [IP]")] * 3,
        ("twice 10.0.0.1", "twi… [IP]"),
        *[(f"{n} distant{padding}Bo Lund", f"{n} dis…{padding}[NAME]") for n in "cde"],
        *[(f"the quota {n}", f"the quota {n}") for n in range(9)],
        ("+4222222222222 (Bo Lundberg)", "[PHONE] (Bo Lundberg)"),
        ("x@y.example, " * 1000, "[EMAIL], " * 1000),
    ]
    rows = [*((n, text) for n, (text, _) in enumerate(cases)), *make_edge_case_rows()]
    disclosures_df = find_disclosures(
        create_corpus_df(spark, rows), DisclosurePolicy(names=["bo lund"])
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(disclosures_df))
    actual = check_and_collect_in_order(disclosures_df, rows, ["spans"])
    assert [row.sanitised_text for row in actual] == [
        *(expected for _, expected in cases),
        *(text for _, text in make_edge_case_rows()),
    ]
    assert [span[:3] for span in actual[0].spans] == [
        (6, 11, "generalised"),
        (12, 17, "removed"),
        (18, 31, "email"),
    ]


def test_redacts_quasi_identifiers_for_entity_in_single_distinct_text(spark):
    cases = [
        ("ask Zwirbel at z@a.example", "ask [REMOVED] at [EMAIL]"),
        *[("ask Quorn at q@a.example", "ask [REMOVED] at [EMAIL]")] * 20,
        *[(f"ask at desk {n}", f"ask at desk {n}") for n in range(200)],
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    assert [
        row.text
        for row in check_and_collect_in_order(
            sanitise(create_corpus_df(spark, rows)), rows
        )
    ] == [expected for _, expected in cases]


def test_redacts_quasi_identifier_at_any_distance_from_entity(spark):
    gaps = [" ", "  ", "   ", " and" * 500 + " "]
    rows = list(
        enumerate([*(f"Quorn{gap}q@a.example" for gap in gaps), *["and"] * 200])
    )
    actual = check_and_collect_in_order(sanitise(create_corpus_df(spark, rows)), rows)
    assert [row.text for row in actual[:4]] == [
        f"[REMOVED]{gap}[EMAIL]" for gap in gaps
    ]


def test_redacts_all_quasi_identifiers_in_document_with_many_entities(spark):
    entries = [f"n{n} u{n}@a.example" for n in range(80)]
    rows = list(enumerate([" ".join(entries), *entries]))
    actual = check_and_collect_in_order(sanitise(create_corpus_df(spark, rows)), rows)
    assert [row.text for row in actual] == [
        " ".join(["[REMOVED] [EMAIL]"] * 80),
        *["[REMOVED] [EMAIL]"] * 80,
    ]


def test_corpus_vocabulary_is_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "keepstep.llm.sanitisation.saved",
        lambda df: plans.append(get_query_plan(df)) or saved(df),
    )
    filler_texts = [
        " ".join(["ask at", *(f"w{n}x{word_index}" for word_index in range(300))])
        for n in range(200)
    ]
    rows = list(enumerate(["ask Zwirbel at z@a.example", *filler_texts]))
    assert [
        row.text
        for row in check_and_collect_in_order(
            sanitise(create_corpus_df(spark, rows)), rows
        )
    ] == ["ask [REMOVED] at [EMAIL]", *filler_texts]
    (count_plan,) = [plan for plan in plans if "collect_set(struct(form" in plan]
    assert "Broadcast" not in count_plan


def test_sanitise_preserves_schema_on_empty_input(spark):
    docs_df = create_corpus_df(spark, [])
    sanitised_df = sanitise(docs_df)
    assert (sanitised_df.dtypes, sanitised_df.collect()) == (docs_df.dtypes, [])
