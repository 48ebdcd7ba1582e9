"""Rule-based quality filtering: per-document heuristics and per-host boilerplate removal.

Menus, footers and notices are detected by their high document frequency within a host. They are removed, and
documents with too little remaining content are rejected. Lines are counted by hash, and everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.functions.columns import column, columns
from keepstep.llm.arrays import extract_all, binary_search_floor, let, or_empty, total
from keepstep.llm.batches import WORD_PATTERN
from keepstep.llm.corpus import (
    fingerprint,
    saved,
    text_or_empty,
    with_columns_once,
    join_as_struct,
    with_text,
)
from keepstep.operators.joins import look_up

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and the content left after boilerplate removal.

    Attributes:
        min_words: Minimum word count for a text to pass.
        max_repeated_percent: Maximum percentage of words in repeated trigrams for a text to pass.
        max_line_documents: A line in more of a host's distinct texts than this is boilerplate, regardless of host size.
        max_line_share: If set, a line must also occur in more than this fraction of its host's texts to be boilerplate.
        min_remaining_words: A text is `depleted` if boilerplate removal leaves fewer words than this.
        min_remaining_share: A text is also `depleted` if less than this fraction of its words remains.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float | None = None
    min_remaining_words: int = 20
    min_remaining_share: float = 0.3


def _adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def find_duplicates(values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key = key(get(values, index - 1))
            next_key = key(get(values, index + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(values, is_duplicate)

    return let(sorted_values, find_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Candidates are found by hash and verified by exact comparison."""

    def pack_hash_and_index(word: Column, i: Column) -> Column:
        return shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) + i

    def resolve_trigram(candidate: Column) -> Column:
        i = candidate.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("window"),
            i.alias("at"),
        )

    hashed = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_index
    )
    candidates = _adjacent_duplicates(
        sort_array(hashed), lambda value: shiftright(value, 32)
    )
    repeats = _adjacent_duplicates(
        sort_array(transform(candidates, resolve_trigram)),
        lambda value: value["window"],
    )
    return size(
        array_distinct(
            flatten(transform(repeats, lambda x: sequence(x["at"], x["at"] + 2)))
        )
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return let(extract_all(text, WORD_PATTERN), build_metrics)


def _line_hash(line: Column) -> Column:
    """Hash a line's lowercased letters so that dates and spacing are ignored. Return null if it has no letters."""
    letters = lower(regexp_replace(line, r"\P{L}+", ""))
    return let(letters, lambda normalised: when(normalised != "", xxhash64(normalised)))


def _host_key(host: str) -> Column:
    return xxhash64(column(host))


def _page_key(host: str) -> Column:
    """Return a fingerprint of the host and text, shared by exact duplicates within a host."""
    return fingerprint(concat_ws(":", _host_key(host), text_or_empty()))


def _find_frequent_lines(
    page_lines: DataFrame, thresholds: QualityThresholds
) -> Checkpoint:
    """Return the (`host`, `line`) pairs whose document frequency exceeds the thresholds."""
    candidates = (
        page_lines.groupBy("host", "line")
        .count()
        .filter(col("count") > thresholds.max_line_documents)
    )
    if thresholds.max_line_share is None:
        return saved(candidates.filter("line IS NOT NULL").select("host", "line"))
    with saved(candidates) as counts:
        host_totals = counts.rows.filter("line IS NULL").selectExpr(
            "host", "count AS texts"
        )
        joined = look_up(
            counts.rows.filter("line IS NOT NULL"),
            host_totals,
            ["host"],
            ["line"],
            table_bytes=counts.size,
        )
        return saved(
            joined.filter(
                col("count") > thresholds.max_line_share * col("texts")
            ).select("host", "line")
        )


def _find_boilerplate(
    docs: DataFrame, host: str, thresholds: QualityThresholds
) -> Checkpoint:
    """Return the sorted hashes of each `page`'s boilerplate `lines`. Array size is bounded by the page's line count."""
    # Append a null line to every text, so that its count gives the number of distinct texts per host.
    line_hashes = array_distinct(
        array_append(transform(split(text_or_empty(), "\n"), _line_hash), None)
    )
    exploded = docs.select(
        _host_key(host).alias("host"),
        _page_key(host).alias("page"),
        line_hashes.alias("lines"),
    )
    exploded = exploded.select("host", "page", explode_outer("lines").alias("line"))
    with saved(exploded.distinct()) as page_lines, _find_frequent_lines(
        page_lines.rows, thresholds
    ) as frequent:
        non_null_lines = page_lines.rows.filter("line IS NOT NULL")
        matches = look_up(
            non_null_lines,
            frequent.rows,
            ["host", "line"],
            ["page"],
            "semi",
            table_bytes=frequent.size,
        )
        return saved(
            matches.groupBy("page").agg(sort_array(collect_list("line")).alias("lines"))
        )


def _remove_boilerplate(text: Column, boilerplate: Column) -> Column:
    """Remove boilerplate lines and return a struct of `clean_text`, `n_removed_lines` and `n_removed_words`."""

    def flag_line(line: Column) -> Column:
        is_boilerplate = let(
            _line_hash(line),
            lambda value: get(boilerplate, binary_search_floor(boilerplate, value))
            == value,
        )
        return struct(
            line.alias("line"), coalesce(is_boilerplate, lit(False)).alias("goes")
        )

    def build_result(lines: Column) -> Column:
        removed = F.filter(lines, lambda x: x["goes"])
        retained = F.filter(lines, lambda x: ~x["goes"])
        n_removed_words = total(
            transform(removed, lambda x: regexp_count(x["line"], lit(WORD_PATTERN)))
        )
        return struct(
            when(text.isNotNull(), array_join(retained["line"], "\n")).alias(
                "clean_text"
            ),
            size(removed).cast("long").alias("n_removed_lines"),
            n_removed_words.alias("n_removed_words"),
        )

    return let(transform(or_empty(split(text, "\n")), flag_line), build_result)


def _build_quality_columns(
    docs: DataFrame, host: str, thresholds: QualityThresholds
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with two temporary columns, and the output column expressions derived from them."""
    joined = join_as_struct(
        docs, _find_boilerplate(docs, host, thresholds), "__cleaned", _page_key(host)
    )
    annotated = with_columns_once(
        joined,
        __measures=compute_text_metrics(text_or_empty()),
        __cleaned=_remove_boilerplate(col("text"), col("__cleaned.lines")),
    )
    fields = {
        name: col(struct_col)[name]
        for struct_col in ("__measures", "__cleaned")
        for name in annotated.schema[struct_col].dataType.names
    }
    n_words = fields["n_words"]
    n_remaining = fields["n_words"] - fields["n_removed_words"]
    failed = (n_words < thresholds.min_words) | (
        100 * fields["n_repeat_words"] > thresholds.max_repeated_percent * n_words
    )
    too_short = (n_remaining < thresholds.min_remaining_words) | (
        n_remaining < thresholds.min_remaining_share * n_words
    )
    depleted = (n_remaining < n_words) & too_short
    return annotated, {
        **fields,
        "base_failed": failed,
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate lines, and flag passing documents as `kept`.

    Adds the fields of `compute_text_metrics`; `clean_text`, `n_removed_lines` and `n_removed_words`; and the two
    rejection flags, `base_failed` and `depleted`. Existing columns with these names are overwritten, and all others
    are preserved.

    Every row is returned, and empty input gives empty output. Null text has no words, fails and stays null. Rows
    with a null host are grouped as one host, and ids are ignored. Duplicate texts, including duplicate rows, count as
    one document, so duplicating a page does not turn it into boilerplate. A value equal to a threshold passes. Texts
    are never truncated.
    """
    annotated, output_columns = _build_quality_columns(docs, host, thresholds)
    return annotated.withColumns(output_columns).drop("__measures", "__cleaned")


def filter_by_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns and boilerplate lines removed."""
    annotated, output_columns = _build_quality_columns(docs, host, thresholds)
    return with_text(
        annotated.filter(output_columns["kept"]), output_columns["clean_text"]
    ).select(*columns(docs.columns))
