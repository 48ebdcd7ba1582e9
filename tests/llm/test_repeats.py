"""Tests for repeated substring detection against a brute-force reference, and for interval tree repeat groups."""

from collections import defaultdict

from hypothesis import example, given, settings
from hypothesis import strategies as st

from keepstep.llm.repeats import (
    find_maximal_repeats,
    remove_repeats,
    find_repeat_groups,
)
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    create_corpus_df,
    check_and_collect_in_order,
    make_edge_case_rows,
    generate_text,
)

CONTEXT_PAIRS = st.lists(
    st.tuples(st.text("ab", max_size=5), st.text("ab", max_size=5)), max_size=6
)


@settings(deadline=None, database=None)
@given(CONTEXT_PAIRS)
@example([("aab", ""), ("aab", ""), ("aaba", ""), ("aaba", "")])
def test_maximal_repeats_and_occurrences_match_brute_force(context_pairs):
    snippets = [f"{left}#{right}".encode() for left, right in context_pairs]
    occurrences = defaultdict(list)
    for index, snippet in enumerate(snippets):
        for start in range(snippet.index(b"#") + 1):
            for end in range(max(snippet.index(b"#") + 1, start + 3), len(snippet) + 1):
                occurrences[snippet[start:end]].append((index, start))
    expected = {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and all(
            len(occurrences[other]) < len(positions)
            for other in occurrences
            if repeat in other != repeat
        )
    }
    actual = find_maximal_repeats(snippets, [len(left) for left, _ in context_pairs], 3)
    assert {repeat: sorted(positions) for repeat, positions in actual} == expected


def test_remove_repeats_matches_brute_force_with_edge_cases_and_oversized_buckets(
    spark, no_broadcasts
):
    passage = generate_text(1, 12)
    min_length_text = "".join(map(chr, range(65, 105)))
    texts = [
        *[
            f"{generate_text(10 + n, 8)} {generate_text(n % 3, 2)} {passage} {generate_text(n % 2, 1)} {generate_text(30 + n, 8)}"
            for n in range(12)
        ],
        *[
            f"1{min_length_text}2",
            f"3{min_length_text}4",
            f"5{min_length_text[:0:-1]}6",
            f"7{min_length_text[:0:-1]}8",
        ],
        *[
            "a" * 40,
            "b" * 41,
            "xyz" * 30_000,
            f"{generate_text(2, 9)}-{generate_text(2, 9)}",
        ],
        *[
            f"é{generate_text(3, 9)}é",
            f"ũ{generate_text(3, 9)}è",
            min_length_text[::2],
            min_length_text[1::2],
            min_length_text[::2] + min_length_text[1::2],
        ],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = check_and_collect_in_order(
        remove_repeats(create_corpus_df(spark, rows), min_length=40, bucket_limit=2),
        rows,
    )
    expected = remove_repeated_spans([text for _, text in rows], 40)
    assert [(row.removed, row.kept_bytes) for row in actual] == expected
    assert [row.kept_text for row in actual] == [
        kept_bytes.decode(errors="replace") for _, kept_bytes in expected
    ]


def test_groups_all_occurrences_of_long_repeat_together(spark):
    long_text = generate_text(1, 300)
    short_text = generate_text(2, 40)
    rows = [
        (1, f"A{long_text}B"),
        (2, f"CC{long_text}"),
        (3, f"{long_text}D{short_text}E"),
        (None, short_text),
        (5, None),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(create_corpus_df(spark, rows)).collect():
        groups[row.group_id].add(row[1:])
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    assert sorted(groups.values(), key=len) == [
        {(2, 3, long_size + 1, long_size + 1 + short_size), (2, None, 0, short_size)},
        {(3, 1, 1, long_size + 1), (3, 2, 2, long_size + 2), (3, 3, 0, long_size)},
    ]


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(create_corpus_df(spark, [])).collect() == []
