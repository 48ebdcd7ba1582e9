"""Quality classifier based on a sparse ensemble of weighted rules over text features.

The rules are fitted on a bounded sample of labelled documents and compiled into one column expression, so scoring
a corpus is a single pass in the JVM that computes only the features the rules reference.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    exp,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from keepstep.functions.columns import all_of, column
from keepstep.llm.arrays import extract_all, let
from keepstep.llm.batches import WORD_PATTERN
from keepstep.llm.corpus import text_or_empty, with_columns_once
from keepstep.llm.quality_rules import count_duplicate_lines
from keepstep.llm.rule_fitting import Rule, fit_rules


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_lines(text: Column) -> Column:
    return size(split(text, "\n"))


def _lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C (log type-token ratio). The plain type-token ratio would penalise long texts."""
    return _safe_ratio(log1p(size(array_distinct(words))), log1p(size(words)))


def _count_adjacent_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, index: word == get(words, index - 1)))


# Maps each feature name to a function of the text column and its array of words.
FEATURES = {
    "words": lambda text, words: size(words),
    "characters_per_word": lambda text, words: _safe_ratio(length(text), size(words)),
    "word_variety": lambda text, words: _lexical_diversity(words),
    "doubled_word_share": lambda text, words: _safe_ratio(
        _count_adjacent_duplicates(words), size(words)
    ),
    "words_per_line": lambda text, words: _safe_ratio(size(words), _count_lines(text)),
    "repeated_line_share": lambda text, words: _safe_ratio(
        count_duplicate_lines(text), _count_lines(text)
    ),
    "closed_line_share": lambda text, words: _safe_ratio(
        _matches(text, r"[.!?\"”](\n|\z)"), _count_lines(text)
    ),
    "symbols_per_word": lambda text, words: _safe_ratio(
        _matches(text, r"[#*$%&|<>=~^{}\\]"), size(words)
    ),
    "punctuation_per_word": lambda text, words: _safe_ratio(
        _matches(text, "[.,;:]"), size(words)
    ),
    "exclamations_per_word": lambda text, words: _safe_ratio(
        _matches(text, "[!?]"), size(words)
    ),
    "capital_share": lambda text, words: _safe_ratio(
        _matches(text, r"\p{Lu}"), length(text)
    ),
    "digit_share": lambda text, words: _safe_ratio(
        _matches(text, "[0-9]"), length(text)
    ),
}


@dataclass(frozen=True)
class EnsembleOptions:
    """Hyperparameters for fitting a rule ensemble.

    Attributes:
        sample_rows: Maximum number of labelled documents to train on. Only their features are collected to the driver.
        trees: Number of boosted trees used to generate candidate rules.
        depth: Maximum number of conditions per rule.
        penalty: L1 regularisation strength, relative to the mean log loss. Higher values give fewer rules.
        seed: Random seed for sampling and tree building.
    """

    sample_rows: int = 20_000
    trees: int = 40
    depth: int = 3
    penalty: float = 0.001
    seed: int = 0


def _compute_features(names: list[str]) -> Column:
    text = text_or_empty()

    def build_feature_struct(words: Column) -> Column:
        return struct(
            *[FEATURES[name](text, words).cast("double").alias(name) for name in names]
        )

    return let(extract_all(text, WORD_PATTERN), build_feature_struct)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, options: EnsembleOptions
) -> DataFrame:
    """Return features and `label` for the labelled documents with the lowest id hashes, in deterministic order."""
    label = column(label_col).cast("int")
    id_hash = xxhash64(lit(options.seed), "doc_id")
    mean_labels = (
        labels.filter(isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    sampled_labels = (
        mean_labels.filter("label IN (0, 1)")
        .orderBy(id_hash, "doc_id")
        .limit(options.sample_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = labelled.select(
        id_hash.alias("draw"), "label", inline(array(_compute_features(list(FEATURES))))
    )
    return (
        features.distinct()
        .orderBy(features.columns)
        .limit(options.sample_rows)
        .drop("draw")
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are the `intercept` plus the `weights` of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        options: EnsembleOptions = EnsembleOptions(),
    ) -> RuleEnsemble:
        """Fit a model that predicts the `label_col` column of `labels`, joined on `doc_id`, from document text alone.

        Labels other than 0 and 1, ids with conflicting labels, and null ids are ignored, and rows are deduplicated.
        If either class is missing, the model has no rules and predicts the smoothed prior of label 1 for every text.
        """
        table = _sample_training_data(docs, labels, label_col, options).toArrow()
        features = {name: table[name].to_numpy() for name in FEATURES}
        targets = table["label"].to_numpy()
        return cls(
            *fit_rules(
                features,
                targets,
                options.trees,
                options.depth,
                options.penalty,
                options.seed,
            )
        )

    def compiled(self) -> Column:
        """Return the probability of label 1 as an expression over the `text` column."""

        def compute_log_odds(features: Column) -> Column:
            terms = [
                when(
                    all_of(
                        (features[name] > threshold) == above
                        for name, above, threshold in rule
                    ),
                    weight,
                ).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            return sum(terms, lit(self.intercept))

        used_features = sorted({name for rule in self.weights for name, _, _ in rule})
        return 1 / (1 + exp(-let(_compute_features(used_features), compute_log_odds)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `score` column with a probability from 0 to 1, preserving all other columns.

        Each row is scored independently on its full text, and null text is treated as empty. A feature value equal to
        a rule's threshold does not count as above it. Empty input gives empty output.
        """
        return with_columns_once(docs, score=self.compiled())

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        parsed = json.loads(text)
        return cls(
            parsed["intercept"],
            {tuple(map(tuple, rule)): weight for rule, weight in parsed["rules"]},
        )

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{name} {'>' if above else '<='} {threshold}"
                for name, above, threshold in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])
