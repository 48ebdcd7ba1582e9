"""Tests for thread reconstruction from quoted text. All messages are synthetic."""

import random
import re

from pyspark.sql.functions import (
    col,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from keepstep.llm.as_of import as_of_join
from keepstep.llm.quotations import to_chat_format, link_quotations
from keepstep.llm.threads import compute_reply_order
from tests.llm.corpora import (
    check_and_collect_in_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_query_plan

QUESTION = "Why does the nightly load fail? It worked until the disks were replaced."
ANSWER = "Perhaps the new disks are mounted read-only."
LONG_TEXT = generate_text(1, 30_000)


def create_messages_df(spark, *rows: tuple):
    """Create a messages DataFrame from (message_id, sent_at in epoch seconds, text, role) tuples."""
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    messages_df = create_df(
        spark,
        "row_no int, message_id string, sent_at int, text string, role string",
        *numbered_rows,
    )
    return with_conflicting_columns(
        messages_df.withColumn("sent_at", timestamp_seconds("sent_at"))
    )


def test_links_replies_to_parents_in_thread_order(spark, no_broadcasts):
    rows = [
        ("ask", 1, QUESTION),
        (
            "trimmed",
            3,
            f"On Monday, Ann wrote:\r\n> it worked UNTIL the\r\n> disks were replaced.\r\n\r\n{ANSWER}",
        ),
        ("inline", 2, "> Why does the nightly load fail?\nNo idea.\n> It worked\nSo?"),
        ("nested", 4, f"Yes!\n\n>> {QUESTION}\n> {ANSWER}"),
        ("short", 9, "> Yes!\nGood."),
        (
            "after a loss",
            5,
            f"> > {QUESTION}\n> This message is not in the archive.\nAgreed.",
        ),
        ("to inline", 8, "> No idea.\n> So?\nPity."),
        ("to inline", 8, "> No idea.\n> So?\nPity."),
        ("too early", 1, f"> {QUESTION}\nFirst!"),
        ("undated", None, f"> {QUESTION}\nWhen?"),
        ("asked again", 20, QUESTION),
        (None, 21, f"> {QUESTION}\n{LONG_TEXT}"),
        ("only a quote", 22, f"> {LONG_TEXT}"),
        ("null", 23, None),
        ("empty", 24, ""),
    ]
    linked_df = link_quotations(
        create_messages_df(spark, *[(*row, None) for row in rows])
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(linked_df))
    actual = [
        (r.parent_id, r.quote_level, r.thread_id, r.depth, r.position, r.text)
        for r in check_and_collect_in_order(linked_df, rows)
    ]
    assert actual == [
        (None, None, "ask", 0, 0, QUESTION),
        ("ask", 1, "ask", 1, 3, ANSWER),
        ("ask", 1, "ask", 1, 1, "No idea.\nSo?"),
        ("trimmed", 1, "ask", 2, 4, "Yes!"),
        ("nested", 1, "ask", 3, 5, "Good."),
        ("ask", 2, "ask", 1, 6, "Agreed."),
        ("inline", 1, "ask", 2, 2, "Pity."),
        ("inline", 1, "ask", 2, 2, "Pity."),
        (None, None, "too early", 0, 0, "First!"),
        (None, None, "undated", 0, 0, "When?"),
        (None, None, "asked again", 0, 0, QUESTION),
        ("asked again", 1, "asked again", 1, 1, LONG_TEXT),
        (None, 1, "asked again", 2, 2, ""),
        (None, None, "null", 0, 0, None),
        (None, None, "empty", 0, 0, ""),
    ]


def test_short_quote_links_to_source_unless_ambiguous_or_longer_quote_matches(spark):
    rows = [
        ("ask", 1, f"Thanks. {QUESTION}"),
        ("invite", 2, "Thanks. We should talk about the budget. Can you make Friday?"),
        ("other", 3, f"Thanks. {ANSWER}"),
        ("accept", 4, "> Can you make Friday?\nI can."),
        ("vague", 5, "> Thanks.\nNot at all."),
        ("both", 6, "> Can you make Friday? Why does the nightly load fail?\nNo idea."),
        *[(f"later {n}", 7 + n, f"Can you make Friday? Room {n}.") for n in range(3)],
    ]
    actual = check_and_collect_in_order(
        link_quotations(create_messages_df(spark, *[(*row, None) for row in rows])),
        rows,
    )
    assert {row.message_id: row.parent_id for row in actual if row.parent_id} == {
        "accept": "invite",
        "both": "ask",
    }


def test_links_within_scope_and_splits_long_chats(spark):
    rows = [
        ("a", 1, "Hi", "x"),
        ("b", 2, "Hi", "y"),
        ("c", 3, ">Hi\nHo", "x"),
        ("d", 4, ">Hi\nHa", "x"),
    ]
    chats_df = to_chat_format(
        link_quotations(create_messages_df(spark, *rows), scope="role"), turns_per_row=2
    )
    assert_rows_equal(
        chats_df,
        [
            ("a", 0, [("x", "Hi"), ("x", "Ho")]),
            ("a", 1, [("x", "Ha")]),
            ("b", 0, [("y", "Hi")]),
        ],
    )


def test_reply_order_is_depth_first_for_wide_deep_tree_with_ties(spark):
    rng, parents = random.Random(3), {}
    for node in range(2, 90):
        earlier_nodes = [0, *range(2, node - node % 2)]
        parents[node] = rng.choice([0, earlier_nodes[-1], rng.choice(earlier_nodes)])
    edges = [
        ((node // 2, node), (parent // 2, parent)) for node, parent in parents.items()
    ]
    schema = "node struct<time: bigint, id: int>, parent struct<time: bigint, id: int>"
    actual = sorted(
        compute_reply_order(create_df(spark, schema, *edges)).rows.collect(),
        key=lambda row: row.position,
    )
    assert [(row.position, row.root.id) for row in actual] == [
        (position, 0) for position in range(1, 89)
    ]
    path = [actual[0].root]
    for row in actual:
        assert path[row.depth - 1] == row.parent and all(
            prev_sibling.time <= row.node.time for prev_sibling in path[row.depth :][:1]
        )
        path[row.depth :] = [row.node]


def test_as_of_join_balances_partitions_under_key_and_time_skew(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "8")
    rows = [
        (n, 0 if n % 4 else n % 1000, 700 if n % 3 == 0 else n * 7 % 1500, n % 11 == 0)
        for n in range(1500)
    ]
    candidate_col = when(col("offers"), struct("time", "id"))
    events_df = create_df(spark, "id int, k int, time bigint, offers boolean", *rows)
    joined_df = as_of_join(events_df, "k", "time", candidate_col, "id")
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    candidates = [
        (key, time, event_id)
        for event_id, key, time, is_candidate in rows
        if is_candidate
    ]
    assert (
        len(actual) == len(rows)
        and max(
            sum(row.task == partition_id for row in actual) for partition_id in range(8)
        )
        < 400
    )
    for row in actual:
        assert row.latest == max(
            (
                candidate[1:]
                for candidate in candidates
                if candidate[0] == row.k and candidate[1] < row.time
            ),
            default=None,
        )


def test_link_quotations_handles_empty_input(spark):
    assert link_quotations(create_messages_df(spark)).collect() == []
