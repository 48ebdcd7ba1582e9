"""Reconstruct conversation threads from quoted text, for email and forum dumps without reply headers.

Each `>` quote level in a message is split into passages, which are normalised and hashed. A quoted passage is as-of
joined to the latest earlier message that contains it unquoted, and the matches vote on the message's parent. Only
hashes are shuffled for the join, and everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.functions.columns import column
from keepstep.llm.arrays import let
from keepstep.llm.as_of import as_of_join
from keepstep.llm.corpus import saved, text_or_empty
from keepstep.llm.threads import compute_reply_order
from keepstep.operators.joins import look_up

MIN_SENTENCE_CHARACTERS = 20

# Matches a line such as "On Monday, Ann wrote:" that introduces a quotation, at any quote level.
_ATTRIBUTION_PATTERN = r"(?md)^[ \t>]*+.{0,200} (?:wrote|writes):[ \t]*+\n(?=\s*+>)"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s++|\n[ \t>]*+\n"


def parse_quote_lines(text: Column) -> Column:
    """Return each `line` of a message with its quote `level` (number of leading `>`), excluding attribution lines."""
    lines = split(
        regexp_replace(replace(text, lit("\r\n"), lit("\n")), _ATTRIBUTION_PATTERN, ""),
        "\n",
    )

    def with_level(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, r"^[ \t>]*", 0), lit(">"))
        return struct(level.alias("level"), line.alias("line"))

    return transform(lines, with_level)


def strip_quotations(text: Column) -> Column:
    """Remove quoted lines, their attributions, and leading and trailing empty lines from a message."""
    return btrim(
        array_join(
            F.filter(parse_quote_lines(text), lambda x: x["level"] == 0)["line"], "\n"
        ),
        lit("\n"),
    )


def _extract_passages(text: Column, min_characters: int) -> Column:
    """Return a (`level`, `short`, `letters`) struct for each quote level's full text and each of its sentences.

    Passages are normalised to lowercase letters and digits, so a quotation still matches after being rewrapped or
    trimmed to a subset of its sentences.
    """

    def normalise(sentence: Column) -> Column:
        return lower(regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""))

    def tag_passages(passages: Column, level: Column, is_short: bool) -> Column:
        tags = level.alias("level"), lit(is_short).alias("short")
        return transform(
            array_remove(passages, ""),
            lambda passage: struct(*tags, passage.alias("letters")),
        )

    def build_passages(sentences: Column, level: Column) -> Column:
        long_sentences = F.filter(
            sentences, lambda sentence: length(sentence) >= min_characters
        )
        long_passages = array_union(long_sentences, array(array_join(sentences, "")))
        return concat(
            tag_passages(long_passages, level, False),
            tag_passages(array_except(sentences, long_sentences), level, True),
        )

    def extract_level(lines: Column, level: Column) -> Column:
        # Lines at other quote levels are blanked, so they act as sentence boundaries.
        block = array_join(
            transform(lines, lambda x: when(x["level"] == level, x["line"])), "\n", ""
        )
        return let(
            transform(split(block, _SENTENCE_BREAK_PATTERN), normalise),
            lambda sentences: build_passages(sentences, level),
        )

    def extract_all_levels(lines: Column) -> Column:
        return flatten(
            transform(
                array_distinct(lines["level"]),
                lambda level: extract_level(lines, level),
            )
        )

    return let(parse_quote_lines(text), extract_all_levels)


def _count_short_sentence_votes(passages: DataFrame, quotes: DataFrame) -> Checkpoint:
    """Sum the `votes` of quoted short sentences for their `latest` source message, keeping totals of at least 0.5."""
    sources = (
        passages.filter("short AND level = 0").select("passage", "node").distinct()
    )
    with saved(
        sources.groupBy("passage").agg(
            count("*").alias("writers"), F.min("node").alias("first")
        )
    ) as counts:
        with_counts = look_up(
            quotes, counts.rows, ["passage"], ["node"], table_bytes=counts.size
        )
        vote = when(col("latest") == col("first"), 1).otherwise(1 / col("writers"))
        votes = with_counts.groupBy("node", "level", "short", "latest").agg(
            F.round(F.sum(vote), 9).alias("votes")
        )
        return saved(votes.filter("votes >= 0.5"))


def _find_parent_messages(
    messages: DataFrame, node: Column, scope: Column, min_characters: int
) -> Checkpoint:
    """Return each `node` with a matched quotation, along with its `parent` and the quote `level` of the match."""
    passage_hash = "xxhash64(scope, short, letters) AS passage"
    passages = (
        messages.select(
            node.alias("node"),
            scope.alias("scope"),
            inline(_extract_passages(text_or_empty(), min_characters)),
        )
        .selectExpr(
            "node",
            "node.time",
            "level",
            "short",
            passage_hash,
            "length(letters) AS weight",
        )
        .filter("time IS NOT NULL")
    )
    with saved(passages) as checkpoint:

        def match_quotes(condition: str) -> DataFrame:
            source_node = when(col("level") == 0, col("node"))
            joined = as_of_join(
                checkpoint.rows.filter(condition),
                "passage",
                "time",
                source_node,
                "node",
            )
            return joined.filter("level > 0 AND latest IS NOT NULL")

        votes = (
            match_quotes("NOT short")
            .groupBy("node", "level", "short", "latest")
            .agg(F.sum("weight").alias("votes"))
        )
        best_match = F.max(
            struct(-col("level"), ~col("short"), "votes", "latest", "level")
        ).alias("winner")
        with _count_short_sentence_votes(
            checkpoint.rows, match_quotes("short")
        ) as short_votes:
            best_matches = (
                votes.unionByName(short_votes.rows).groupBy("node").agg(best_match)
            )
            return saved(
                best_matches.selectExpr(
                    "node", "winner.latest AS parent", "winner.level"
                )
            )


def link_quotations(
    messages: DataFrame,
    scope: str | None = None,
    min_characters: int = MIN_SENTENCE_CHARACTERS,
) -> DataFrame:
    """Link each message to its parent, order every thread, and strip quotations from the text.

    Messages have the columns `message_id`, `sent_at` and `text`. If `scope` names a column, such as a forum name, only
    messages with the same value are linked. The parent is the source of the most quoted characters at the outermost
    quote level with a match, with ties broken by latest time. Replies to a missing message therefore attach to the
    message it quoted. Sentences shorter than `min_characters` are a fallback for levels with no longer match. Each
    contributes one vote if it has only one earlier source message, and otherwise 1/n, where n counts all messages
    that contain it unquoted. A parent needs at least 0.5 votes.

    Adds `parent_id`, the `quote_level` of the match, `thread_id` (the root message's id), `depth`, and `position`
    in the thread (depth-first, with replies ordered by time). Existing columns with these names are overwritten, and
    all others are preserved.

    Every row is returned, and empty input gives empty output. A message whose quotations match no strictly earlier
    message starts a thread, and one with a null timestamp is never linked. Null text stays null. Ids may be null or
    duplicated, and rows with the same id, timestamp and text share one position. Texts are never truncated.
    """
    scope_key = xxhash64(column(scope)) if scope else lit(0)
    time = unix_micros(col("sent_at").cast("timestamp")).alias("time")
    node = struct(
        time,
        col("message_id").alias("id"),
        xxhash64(scope_key, text_or_empty()).alias("content"),
    )
    with _find_parent_messages(messages, node, scope_key, min_characters) as parents:
        replies = compute_reply_order(parents.rows)
    reply_lookup = replies.rows.select(
        col("node").alias("__node"), struct(replies.rows.columns[1:]).alias("__reply")
    )
    linked = look_up(
        messages.withColumn("__node", node),
        reply_lookup,
        ["__node"],
        ["text"],
        "left",
        table_bytes=replies.size,
    )
    reply = col("__reply")
    output_columns = {
        "text": strip_quotations(col("text")),
        "parent_id": reply["parent"]["id"],
        "quote_level": reply["level"],
        "thread_id": coalesce(reply["root"], "__node")["id"],
        "depth": coalesce(reply["depth"], lit(0)),
        "position": coalesce(reply["position"], lit(0)),
    }
    return linked.withColumns(output_columns).drop("__node", "__reply")


def to_chat_format(
    linked: DataFrame, role: str = "role", turns_per_row: int = 100
) -> DataFrame:
    """Group linked messages by `thread_id` and `part` into `turns`, an array of `role` and `content` in reply order.

    Threads longer than `turns_per_row` are split into multiple parts. Duplicate rows produce a single turn, and
    threads with a null id are dropped.
    """
    turn = struct(column(role).alias("role"), col("text").alias("content")).alias(
        "turn"
    )
    sorted_turns = sort_array(collect_set(struct("position", turn)))["turn"].alias(
        "turns"
    )
    part = floor(col("position") / turns_per_row).alias("part")
    return (
        linked.filter(isnotnull("thread_id"))
        .groupBy("thread_id", part)
        .agg(sorted_turns)
    )
