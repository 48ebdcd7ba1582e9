"""Tests for rule ensemble fitting and the compiled scoring expression."""

import re

import numpy as np
import pytest

from keepstep.llm.rule_ensemble import EnsembleOptions, RuleEnsemble
from keepstep.llm.rule_fitting import fit_rules, fit_lasso_logistic
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan


def labels(spark, *rows: tuple):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, quality int", *rows)
    )


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((30, 1500)) < 0.4
    targets = (
        rng.random(1500) < 1 / (1 + np.exp(1 - 3 * rule_matrix[0] + 2 * rule_matrix[1]))
    ).astype(float)
    intercept, *weights = fit_lasso_logistic(rule_matrix, targets, penalty=0.015)
    errors = 1 / (1 + np.exp(-intercept - weights @ rule_matrix)) - targets
    gradient = rule_matrix @ errors / len(targets)
    assert list(np.flatnonzero(weights)) == [0, 1] and abs(gradient).max() < 0.0151
    assert [errors.mean(), *gradient[:2]] == pytest.approx([0, -0.015, 0.015], abs=1e-4)


def test_fit_rules_recovers_conjunction_despite_noise_features():
    rng = np.random.default_rng(2)
    features = {name: rng.integers(0, 10, 2000).astype(float) for name in "abcd"}
    targets = (features["a"] > 3) & (features["b"] < 6)
    _, rules = fit_rules(
        features, targets.astype(float), trees=20, depth=3, penalty=0.002, seed=0
    )
    assert list(rules) == [(("a", True, 3.5), ("b", False, 5.5))]


def test_model_fit_on_bounded_sample_generalises_to_unseen_documents(spark):
    # Every third text is intentionally corrupted.
    texts = [
        generate_text(n, 30 + n % 7).replace(" ", " " if n % 3 else " | ")
        for n in range(150)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    label_rows = [(n, int(n % 3 > 0)) for n in range(100)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (777, 1),
        (900, 7),
    ]
    docs_df = create_corpus_df(spark, rows)
    model = RuleEnsemble.fit(
        docs_df, labels(spark, *label_rows), options=EnsembleOptions(sample_rows=60)
    )
    assert (
        RuleEnsemble.from_json(model.to_json()) == model
        and len(str(model).splitlines()) <= 3
    )
    scored_df = model.score(docs_df)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(scored_df))
    scores = [
        row.score for row in check_and_collect_in_order(scored_df, rows, ["score"])
    ]
    assert [score > 0.5 for score in scores[:150]] == [n % 3 > 0 for n in range(150)]
    assert all(0 <= score <= 1 for score in scores) and scores[150] == scores[151]


def test_greater_than_condition_excludes_threshold_value(spark):
    model = RuleEnsemble(
        -1.0, {(("digit_share", False, 0.0), ("words", True, 2.0)): 1.0}
    )
    rows = [(1, "a b"), (2, "a b c"), (3, "a b 3")]
    scores = [
        row.score
        for row in check_and_collect_in_order(
            model.score(create_corpus_df(spark, rows)), rows, ["score"]
        )
    ]
    assert scores == pytest.approx([1 / (1 + np.e), 0.5, 1 / (1 + np.e)])


def test_empty_training_set_yields_neutral_scores(spark):
    model = RuleEnsemble.fit(create_corpus_df(spark, []), labels(spark))
    assert [
        row.score
        for row in model.score(create_corpus_df(spark, [(1, None), (2, "a")])).collect()
    ] == [0.5, 0.5]
    assert model.score(create_corpus_df(spark, [])).collect() == []
