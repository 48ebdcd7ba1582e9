"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
)

from keepstep.llm.arrays import extract_all, let, find_match_spans, span, total

PATTERN_KINDS = ("email", "ip", "card", "phone")
NAME = "name"
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# Matches start only at the beginning of a character run or the end of the previous match, and are possessive.
# This gives the same results as the naive patterns, but in linear time and without recursion on runs of any length.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        return size(digits).between(13, 19) & (
            total(transform(reverse(digits), luhn_term)) % 10 == 0
        )

    return let(extract_all(value, "[0-9]"), is_valid)


def _is_phone_number(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]")).between(9, 15)


def _label_matches(matches: Column, kind: str) -> Column:
    def label_match(match: Column) -> Column:
        entity = (
            regexp_replace(match["value"], "[^0-9]", "")
            if kind in ("card", "phone")
            else lower(match["value"])
        )
        return span(match["start"], match["end"], kind=lit(kind), entity=entity)

    return transform(matches, label_match)


def find_pii_spans(text: Column, names: Sequence[str] = ()) -> Column:
    """Return PII spans sorted by start offset, each with its `kind` and normalised `entity`.

    For each kind, takes the leftmost non-overlapping matches and drops those that fail validation. Spans of
    different kinds may overlap. `names` lists additional words or phrases to match case-insensitively.
    """

    def collect_spans(text_with_digit: Column) -> Column:
        # Prefilter on a single character, which is far cheaper than trying the regex at every position.
        text_with_at, text_with_plus = (
            when(text.contains(char), text).otherwise("") for char in "@+"
        )
        matches = {
            "email": find_match_spans(text_with_at, _EMAIL_PATTERN),
            "ip": F.filter(
                find_match_spans(text_with_digit, _IP_PATTERN),
                lambda m: _is_ipv4_address(m["value"]),
            ),
            "card": F.filter(
                find_match_spans(text_with_digit, _CARD_PATTERN),
                lambda m: _is_card_number(m["value"]),
            ),
            "phone": F.filter(
                find_match_spans(text_with_plus, _PHONE_PATTERN),
                lambda m: _is_phone_number(m["value"]),
            ),
        }
        if names_pattern := "|".join(
            map(re.escape, sorted(filter(None, names), key=len, reverse=True))
        ):
            matches[NAME] = find_match_spans(
                text,
                f"(?iu)(?<!{TERM_CHARACTER})(?:{names_pattern})(?!{TERM_CHARACTER})",
            )
        return sort_array(
            concat(*[_label_matches(spans, kind) for kind, spans in matches.items()])
        )

    return let(when(text.rlike("[0-9]"), text).otherwise(""), collect_spans)
