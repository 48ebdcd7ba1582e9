"""Brute-force reference implementations that compute the operators' expected results from lists of texts."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations
from math import log, log10

Texts = Sequence[str | None]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(values: Sequence, width: int) -> list:
    return [values[start : start + width] for start in range(len(values) - width + 1)]


def remove_repeated_spans(
    texts: Texts, min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for data in encoded for window in sliding_windows(data, min_length)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, min_length)):
            if window_counts[window] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def cluster_by_jaccard(
    texts: Texts, threshold: float = 0.8, width: int = 5
) -> list[tuple[int, int]]:
    """Return each text's cluster ID (the cluster's lowest index) and its degree in the similarity graph."""
    tokenized_texts = [tuple(split_words((text or "").lower())) for text in texts]
    shingles = [
        set(sliding_windows(words, width) or ([words] if words else []))
        for words in tokenized_texts
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        min_size, max_size = sorted([len(shingles[i]), len(shingles[j])])
        overlap = (
            len(shingles[i] & shingles[j])
            if min_size and min_size / max_size >= threshold
            else 0
        )
        if overlap and overlap / (min_size + max_size - overlap) >= threshold:
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, degrees))


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(tuple(words), 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_boilerplate(
    texts: Texts, hosts: Sequence, most: int, share: float
) -> list[str | None]:
    def normalize(line: str) -> str:
        return "".join(filter(str.isalpha, line)).lower()

    distinct_docs = {(host, text or "") for host, text in zip(hosts, texts)}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    doc_freq = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(map(normalize, text.split("\n")))
        if line
    )

    def clean_text(host, text: str) -> str:
        max_doc_freq = max(most, share * docs_per_host[host])
        return "\n".join(
            line
            for line in text.split("\n")
            if doc_freq[host, normalize(line)] <= max_doc_freq
        )

    return [text and clean_text(host, text) for host, text in zip(hosts, texts)]


def plain_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_benchmark_overlaps(
    texts: Texts, items: Sequence[tuple], window: int
) -> list[tuple[int, int, list]]:
    """Return the word count, overlapping word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if words := plain_words(item_text):
            for ngram in sliding_windows(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


class SuffixTree:
    """A dictionary-backed probabilistic suffix tree. Context tokens are ordered from newest to oldest."""

    def __init__(
        self,
        texts: Texts,
        depth: int,
        min_frequency: float,
        min_divergence: float,
        discount: float,
    ) -> None:
        self.depth = depth
        self.discount = discount
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self._events(text):
                for length in range(len(context) + 1):
                    self.counts[context[:length]][token] += 1
        self.totals = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.counts.items()
            }
        )
        frequent = [
            context
            for context, total in self.totals.items()
            if total >= max(2, min_frequency * self.totals[()])
        ]
        significant = [
            context
            for context in frequent
            if context and self._divergence(context) >= min_divergence
        ]
        self.retained = {
            (),
            *(
                context[:length]
                for context in significant
                for length in range(len(context) + 1)
            ),
        }

    def _events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = ["", *split_words(ascii_lower(text)), ""]
        return [
            (tuple(tokens[max(0, i - self.depth) : i][::-1]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context: tuple, token: str, held_out: int = 0) -> float:
        count = self.counts[context][token] - held_out
        total = self.totals[context] - held_out
        num_successors = len(self.counts[context]) - (held_out and not count)
        if not context:
            return (count + 0.1) / (total + 0.1 * (num_successors + 1))
        backoff_mass = (
            (1 + self.discount)
            * num_successors
            * self.chance(context[:-1], token, held_out)
        )
        return (max(count - self.discount, 0) + backoff_mass) / (total + num_successors)

    def _divergence(self, context: tuple) -> float:
        gains = (
            count
            * log(self.chance(context, token, 1) / self.chance(context[:-1], token, 1))
            for token, count in self.counts[context].items()
        )
        return sum(gains) / self.totals[context]

    def _state(self, context: tuple) -> tuple:
        return context if context in self.retained else self._state(context[:-1])

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        events = self._events(text)
        return (
            len(events),
            sum(token in self.counts[()] for _, token in events),
            sum(log10(self.chance((), token)) for _, token in events),
            sum(
                log10(self.chance(self._state(context), token))
                for context, token in events
            ),
        )
