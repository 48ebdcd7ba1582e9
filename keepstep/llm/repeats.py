"""Find repeated byte strings using the longest common prefix (LCP) interval tree of a suffix array.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned into independent buckets:

1. Each window of `min_length` bytes selects an *anchor* (minimizer) by content, so equal windows select the same one.
   Adjacent windows sharing an anchor form a *segment* (the `piece` column), and the anchor bytes are its *bucket* key.
2. Initially only hashes are shuffled. Single-segment buckets contain no repeats, and identical segments are fetched
   once, with their count. Buckets that are still oversized are split using longer keys around the anchor.
3. Each bucket gets a suffix array with its LCP lengths and preceding bytes. A single stack-based scan visits all
   LCP intervals. An interval whose preceding bytes differ is a maximal repeat, and its suffixes are all the
   occurrences of that repeat.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from math import isqrt
from operator import itemgetter, ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from keepstep.checkpoints import Checkpoint
from keepstep.llm.arrays import merge_spans, or_empty, span
from keepstep.llm.batches import (
    GOLDEN_GAMMA,
    flatten_bytes,
    sliding_uint64_view,
    is_run_start,
    chunk_by_text_bytes,
)
from keepstep.llm.corpus import (
    TEXT_KEY,
    saved,
    text_key,
    text_or_empty,
    with_columns_once,
    join_as_struct,
)
from keepstep.operators.joins import broadcast_if_small, look_up

MIN_REPEAT_BYTES = 200
MAX_BUCKET_SIZE = 2_000

_PIECE = ["bucket", "piece"]
_PLACE = [TEXT_KEY, "start"]
_CHUNK_BYTES = 2**21
# Windows are processed in blocks of this size so that a hash and a position can be packed into 32 bits.
_BLOCK_SIZE = 2**15


def _anchor_length(min_length: int) -> int:
    """Return the anchor length. Shorter anchors give fewer segments, but more unrelated segments per bucket."""
    return 2 * min_length // 5


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_minimizers(
    data: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor (a window's leftmost minimum-hash position) and the first window that selects it."""
    num_candidates = min_length - _anchor_length(min_length) + 1
    num_windows = len(data) - min_length + 1
    ngrams = sliding_uint64_view(data)
    positions = np.arange(_BLOCK_SIZE + num_candidates, dtype=np.uint32)
    anchors, first_windows = [], []
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        block = ngrams[
            block_start : min(block_start + _BLOCK_SIZE, num_windows)
            + num_candidates
            - 1
        ]
        minima = _sliding_window_min(
            (block * GOLDEN_GAMMA >> 48).astype(np.uint32) << 16
            | positions[: len(block)],
            num_candidates,
        )
        run_starts = np.flatnonzero(is_run_start(minima))
        anchors.append(block_start + (minima[run_starts] & 0xFFFF).astype(np.int64))
        first_windows.append(block_start + run_starts)
    anchors = np.concatenate(anchors)
    first_windows = np.concatenate(first_windows)
    return anchors[is_run_start(anchors)], first_windows[is_run_start(anchors)]


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["text"])
        anchors, first_windows = _find_minimizers(data, min_length)
        rows = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(first_windows, offsets[rows])
        ends = np.minimum(
            np.append(first_windows[1:] - 1 + min_length, len(data)), offsets[rows + 1]
        )
        rows, anchors, starts, ends = np.stack([rows, anchors, starts, ends])[
            :, ends - starts >= min_length
        ]
        raw_bytes = data.tobytes()
        yield pa.record_batch(
            {
                "bucket": _hash_byte_ranges(
                    raw_bytes, anchors, anchors + _anchor_length(min_length)
                ),
                "piece": _hash_byte_ranges(raw_bytes, starts, ends),
                TEXT_KEY: chunk[TEXT_KEY].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
            }
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _find_left_branch_points(
    segments: Sequence[bytes], anchors: Sequence[int]
) -> set[tuple[int, int]]:
    """Return each (segment index, offset) where a segment, read backward from its anchor, diverges from another.

    Occurrences of a repeat are aligned at the anchor, so no other suffix can start a maximal repeat.
    """
    reversed_prefixes = [
        segment[:anchor][::-1] for segment, anchor in zip(segments, anchors)
    ]
    order = sorted(range(len(segments)), key=reversed_prefixes.__getitem__)
    lcp = [
        _common_prefix_length(reversed_prefixes[left], reversed_prefixes[right])
        for left, right in pairwise(order)
    ]
    branch_points = set()
    for sweep in zip(order[1:], lcp), zip(order[-2::-1], reversed(lcp)):
        depths = []
        for index, depth in sweep:
            while depths and depths[-1] >= depth:
                depths.pop()
            depths.append(depth)
            branch_points.update(
                [(index, anchors[index] - length) for length in depths]
            )
    return branch_points


def lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the internal nodes of the LCP interval tree in post-order, as (prefix length, start, exclusive end).

    `lcp` holds the length of the longest common prefix of each suffix and its successor in the suffix array.
    """
    stack = [(0, 0)]
    for end, depth in enumerate([*lcp, 0], 1):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))


def find_maximal_repeats(
    segments: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each anchor-aligned maximal repeat, with all its occurrences as (segment index, offset)."""
    suffixes = sorted(
        (segments[index][offset:], index, offset)
        for index, offset in _find_left_branch_points(segments, anchors)
        if len(segments[index]) - offset >= min_length
    )
    lcp = [
        _common_prefix_length(left[0], right[0]) for left, right in pairwise(suffixes)
    ]
    # The start of a segment has no preceding byte, so use a unique sentinel.
    preceding_bytes = [
        segments[index][offset - 1] if offset else ~index
        for _, index, offset in suffixes
    ]
    change_counts = list(
        accumulate(map(ne, preceding_bytes, preceding_bytes[1:]), initial=0)
    )
    for length, start, end in lcp_intervals(lcp):
        _, index, offset = suffixes[start]
        if (
            length >= min_length
            and offset + length > anchors[index]
            and change_counts[start] != change_counts[end - 1]
        ):
            yield suffixes[start][0][:length], [
                suffix[1:] for suffix in suffixes[start:end]
            ]


def _scan_bucket(rows: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    # Cap each segment at two copies, since more would produce the same intervals.
    buckets, segment_hashes, segments, anchors, _ = zip(
        *[row for row in rows for _ in range(min(row[-1], 2))]
    )
    occurrences_by_segment = defaultdict(set)
    for repeat, occurrences in find_maximal_repeats(segments, anchors, min_length):
        repeat_hash = xxh3_64_intdigest(repeat) - 2**63
        for index, offset in occurrences:
            occurrences_by_segment[segment_hashes[index]].add(
                (offset, len(repeat), repeat_hash)
            )
    for segment_hash, occurrences in occurrences_by_segment.items():
        max_end = 0
        for offset, length, repeat_hash in sorted(
            occurrences, key=lambda occurrence: (occurrence[0], -occurrence[1])
        ):
            yield buckets[
                0
            ], segment_hash, offset, length, repeat_hash, offset + length > max_end
            max_end = max(max_end, offset + length)


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*[values.to_numpy(False).tolist() for values in batch.columns])
    )
    occurrences = (
        row
        for _, bucket in groupby(rows, itemgetter(0))
        for row in _scan_bucket(bucket, min_length)
    )
    for chunk in batched(occurrences, 10_000):
        yield pa.record_batch(
            list(zip(*chunk)), [*_PIECE, "offset", "length", "repeat", "is_outermost"]
        )


def _subdivide_segments(segments: DataFrame, min_length: int, step: int) -> DataFrame:
    """Split segments into subsegments of at most `step` windows, bucketed by the bytes all such windows share."""
    anchor, band = col("anchor"), col("band")
    # A window's anchor offset is the number of its bytes before the anchor. A band is a range of these offsets.
    min_offset = anchor - (F.length("bytes") - min_length)
    banded = segments.withColumn(
        "band", explode(sequence(min_offset - min_offset % step, anchor, lit(step)))
    )
    low = greatest(band, min_offset)
    high = least(band + step - 1, anchor)
    subsegment = substring("bytes", anchor - high + 1, high - low + min_length)
    return banded.select(
        xxhash64(
            substring("bytes", anchor - band + 1, min_length - step + 1), band
        ).alias("bucket"),
        xxhash64(subsegment).alias("piece"),
        subsegment.alias("bytes"),
        high.alias("anchor"),
        "copies",
        struct(*_PIECE, (anchor - high).alias("shift")).alias("whole"),
    )


def _find_segment_repeats(
    segments: DataFrame, min_length: int, bucket_limit: int, steps: Sequence[int]
) -> Checkpoint:
    """Return the `offset`, `length`, `repeat` hash and `is_outermost` flag of each repeat in the distinct segments."""

    def scan_segments(df: DataFrame) -> DataFrame:
        sorted_df = (
            df.select(*_PIECE, "bytes", "anchor", "copies")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        schema = "bucket long, piece long, offset long, length long, repeat long, is_outermost boolean"
        return sorted_df.mapInArrow(
            partial(_scan_buckets, min_length=min_length), schema
        )

    if not steps:
        return saved(scan_segments(segments))
    with saved(
        segments.groupBy("bucket").count().filter(col("count") > bucket_limit)
    ) as skewed_buckets:
        if not skewed_buckets.count:
            return saved(scan_segments(segments))
        skewed_keys = broadcast_if_small(skewed_buckets.rows, skewed_buckets.size)
        subsegments = _subdivide_segments(
            segments.join(skewed_keys, "bucket", "left_semi"), min_length, steps[0]
        )
        with (
            saved(
                subsegments.groupBy(*_PIECE, "bytes", "anchor").agg(
                    F.sum("copies").alias("copies")
                )
            ) as distinct,
            _find_segment_repeats(
                distinct.rows, min_length, bucket_limit, steps[1:]
            ) as sub_repeats,
        ):
            skewed_repeats = look_up(
                subsegments,
                sub_repeats.rows,
                _PIECE,
                ["whole"],
                table_bytes=sub_repeats.size,
            ).selectExpr(
                "whole.bucket",
                "whole.piece",
                "whole.shift + offset",
                "length",
                "repeat",
                "is_outermost",
            )
            return saved(
                scan_segments(segments.join(skewed_keys, "bucket", "left_anti")).union(
                    skewed_repeats
                )
            )


def _find_candidate_segments(texts: DataFrame, min_length: int) -> Checkpoint:
    """Return the location of every segment whose bucket contains more than one segment."""
    schema = (
        f"bucket long, piece long, {TEXT_KEY} binary, start int, size int, anchor int"
    )
    with (
        saved(
            texts.mapInArrow(
                partial(_split_into_segments, min_length=min_length), schema
            )
        ) as segments,
        saved(
            segments.rows.groupBy("bucket").count().filter("count > 1").select("bucket")
        ) as candidates,
    ):
        return saved(
            look_up(
                segments.rows,
                candidates.rows,
                ["bucket"],
                _PLACE,
                "semi",
                table_bytes=candidates.size,
            )
        )


def _distinct_segments_with_bytes(locations: DataFrame, texts: DataFrame) -> Checkpoint:
    """Deduplicate segments, returning each with its number of `copies` and its `bytes` read from one occurrence."""
    location = F.min(struct(TEXT_KEY, "start", "size", "anchor")).alias("place")
    distinct = (
        locations.groupBy(*_PIECE)
        .agg(count("*").alias("copies"), location)
        .select(*_PIECE, "copies", "place.*")
    )
    sorted_segments = sort_array(
        collect_list(struct("start", "size", "anchor", *_PIECE, "copies"))
    )
    with saved(
        distinct.groupBy(TEXT_KEY).agg(sorted_segments.alias("wanted"))
    ) as by_text:
        keys = broadcast_if_small(by_text.rows.select(TEXT_KEY), 40 * by_text.count)
        source_texts = (
            texts.join(keys, TEXT_KEY, "left_semi")
            .dropDuplicates([TEXT_KEY])
            .join(by_text.rows, TEXT_KEY)
        )
        with_bytes = transform(
            "wanted",
            lambda seg: seg.withField(
                "bytes", substring("text", seg["start"] + 1, seg["size"])
            ),
        )
        return saved(source_texts.select(inline(with_bytes)).drop("start", "size"))


@contextmanager
def _find_repeat_occurrences(
    docs: DataFrame, min_length: int, bucket_limit: int, outermost: bool
) -> Iterator[DataFrame]:
    """Yield the text key, `start` and `end` of every occurrence of each `repeat` that is maximal in its segments."""
    if not 20 <= min_length <= _BLOCK_SIZE:
        raise ValueError(f"min_length must lie between 20 and {_BLOCK_SIZE}")
    texts = docs.select(
        text_key(), text_or_empty().cast("binary").alias("text")
    ).filter(F.length("text") >= min_length)
    steps = [isqrt(min_length - _anchor_length(min_length)) + 1, 1]
    with _find_candidate_segments(texts, min_length) as locations:
        with _distinct_segments_with_bytes(locations.rows, texts) as segments:
            repeats = _find_segment_repeats(
                segments.rows, min_length, bucket_limit, steps
            )
        with repeats:
            selected_repeats = (
                repeats.rows.filter("is_outermost") if outermost else repeats.rows
            )
            occurrences = look_up(
                locations.rows,
                selected_repeats,
                _PIECE,
                _PLACE,
                table_bytes=repeats.size,
            )
            start = col("start") + col("offset")
            yield occurrences.select(
                TEXT_KEY,
                "repeat",
                start.alias("start"),
                (start + col("length")).alias("end"),
            )


def _span_bounds_aggs() -> tuple[Column, Column]:
    return F.min("start").alias("start"), F.max("end").alias("end")


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Adds `removed` (the maximal removed spans, as UTF-8 byte offsets), `kept_bytes` (the remaining bytes) and
    `kept_text` (those bytes decoded, with truncated characters replaced by U+FFFD). Existing columns with these names
    are overwritten, and all others are preserved.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty, and ids are
    ignored. All occurrences are removed, including the first, and duplicate rows count as repeats too. Occurrences
    may overlap or lie within a single text of any length. `bucket_limit` bounds the number of segments per suffix
    array and does not affect the result.
    """
    with _find_repeat_occurrences(
        docs, min_length, bucket_limit, outermost=True
    ) as occurrences:
        # Occurrences starting in the same `min_length` bin overlap, so pre-aggregate: periodic text has one per byte.
        binned_spans = occurrences.groupBy(
            TEXT_KEY, floor(col("start") / min_length)
        ).agg(*_span_bounds_aggs())
        merged_spans = merge_spans(collect_list(span(col("start"), col("end"))))
        removed_spans = saved(
            binned_spans.groupBy(TEXT_KEY).agg(merged_spans.alias("spans"))
        )
    annotated = with_columns_once(
        join_as_struct(docs, removed_spans, "removed"),
        removed=or_empty(col("removed.spans")),
        kept_bytes=text_or_empty().cast("binary"),
    )
    kept_fragments = zip_with(
        array_prepend("removed.end", lit(0).cast("long")),
        array_append("removed.start", F.length("kept_bytes").cast("long")),
        # array_join only accepts strings. Casting between binary and string preserves the bytes.
        lambda start, end: substring("kept_bytes", start + 1, end - start).cast(
            "string"
        ),
    )
    cleaned = with_columns_once(
        annotated, kept_bytes=array_join(kept_fragments, "").cast("binary")
    )
    return cleaned.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_length` bytes.

    The columns are `group_id`, `n_occurrences`, `doc_id`, and the UTF-8 byte offsets `start` and `end`. Repeats in
    adjacent segments are chained as long as they have the same occurrences. If a repeat contains a long passage that
    occurs more often, that passage therefore forms its own group, and the repeat is reported on either side of it.
    Input is handled as in `remove_repeats`, and each duplicate row counts as a separate occurrence.
    """
    with _find_repeat_occurrences(
        docs, min_length, bucket_limit, outermost=False
    ) as occurrences:
        counts = saved(
            occurrences.groupBy(occurrences.columns).agg(count("*").alias("copies"))
        )
    with (
        counts,
        saved(
            counts.rows.groupBy("repeat").agg(F.min("start").alias("origin"))
        ) as origins,
    ):
        # An occurrence's offset from the origin is constant across the segments of a long repeat.
        shifted = look_up(
            counts.rows, origins.rows, ["repeat"], _PLACE, table_bytes=origins.size
        )
        shifted = shifted.withColumn("shift", col("start") - col("origin"))
        layout_hash = bit_xor(xxhash64(TEXT_KEY, "shift")).alias("layout")
        with saved(
            shifted.groupBy("repeat").agg(
                layout_hash, F.sum("copies").alias("n_occurrences")
            )
        ) as layouts:
            with_layout = look_up(
                shifted, layouts.rows, ["repeat"], _PLACE, table_bytes=layouts.size
            )
            partition_cols = ["layout", "n_occurrences", TEXT_KEY, "shift"]
            window = Window.partitionBy(*partition_cols).orderBy("start", "end")
            prev_max_end = F.max("end").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            is_new_chain = coalesce(
                col("start") + min_length - 1 > prev_max_end, lit(True)
            )
            chained = with_layout.withColumn("opens", is_new_chain).withColumn(
                "chain", count_if("opens").over(window)
            )
            chains = saved(
                chained.groupBy(*partition_cols, "chain").agg(*_span_bounds_aggs())
            )
    joined = look_up(
        docs.select("doc_id", text_key()),
        chains.rows,
        [TEXT_KEY],
        ["doc_id"],
        table_bytes=chains.size,
    )
    return joined.select(
        xxhash64("layout", "chain").alias("group_id"),
        "n_occurrences",
        "doc_id",
        "start",
        "end",
    )
