"""Fit a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) and use it to score a corpus.

A *context* is the last few tokens before a position in a text; its parent is the same context without the oldest
token. Every repeated context is tested and retained if its next-token distribution diverges from its parent's.
A token's *state* is its longest context in the tree. A *cell* is a (context, next token) pair.

The tree grows with the corpus, so it is partitioned into *shards* of bounded size. Contexts too frequent for one
shard, including the empty context, form the *trunk*, whose cells are counted in a separate table. Each token is
shuffled to the shard of its shortest non-trunk context. This co-locates all occurrences of its longer contexts, the
shard's *branches*, so a single shuffle covers all depths. Each shard is joined to the trunk cells it needs. The trunk
boundary only determines where a context is counted and never affects the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    rand,
    sequence,
    shiftright,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.frames import union_all
from keepstep.llm.batches import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    is_run_start,
    parent_indices,
    concat_ranges,
    chunk_by_text_bytes,
)
from keepstep.llm.blocks import (
    CODE_SHIFT,
    Fields,
    block_schema,
    block_sizes,
    by_key,
    build_code_table,
    dictionary_encode_blocks,
    compress_fields,
    partition_stream_into_blocks,
    decoded,
    distinct,
    expanded,
    find_hashes,
    unpack_field,
    unpack_counts,
    downcast_counts,
    factorize_hashes,
    pack_blocks,
    choose_num_partitions,
)
from keepstep.llm.corpus import saved, text_or_empty

# Additive smoothing for the empty context, applied to every token and to one extra out-of-vocabulary token.
PSEUDO_COUNT = 0.1

# End-of-text token. As the oldest token of a context, it marks the start of the text.
_END_TOKEN = GOLDEN_GAMMA
# Padding before the start of a text. Never part of a context.
_PAD_TOKEN = ~GOLDEN_GAMMA
_ROOT_CONTEXT = np.zeros(1, np.uint64)
_PREFIX_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_COUNTS = ("copies", "n_tokens", "n_known")
_SCORES = ("base_score", "score")
_SUM_FIELDS = (*_COUNTS, *_SCORES)

# These control how the work is partitioned and never affect the result.
_CHUNK_BYTES, _COUNTED_BYTES = 2**19, 2**21
_SHARD_TOKENS = 2**18
_PROBES_PER_SHARD, _BYTES_PER_PROBE = 128, 48
_SHARDS_PER_BUCKET, _SHARDS_PER_READER = 4, 80
# Shards are processed in waves so that only one wave's shuffled tokens are on disk at a time.
_FITTING_WAVES, _SCORING_WAVES = 2, 5
_MIN_SHARDS_PER_WAVE = 8


@dataclass(frozen=True)
class TreeOptions:
    """Hyperparameters for fitting a suffix tree.

    Attributes:
        max_depth: Maximum number of tokens in a context.
        min_count: Minimum occurrences for a context to be tested. The leave-one-out test needs at least two.
        min_divergence: Minimum improvement over the parent context's predictions, in nats per token.
        discount: Amount subtracted from each count and given to the parent, on top of the Witten-Bell weight.
    """

    max_depth: int = 3
    min_count: int = 2
    min_divergence: float = 0.01
    discount: float = 0.9

    def __post_init__(self) -> None:
        if not (self.max_depth > 0 and self.min_count >= 2 and 0 <= self.discount <= 1):
            raise ValueError(
                "max_depth must be at least 1, min_count at least 2, and the discount between 0 and 1"
            )

    def tests(self, totals: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Return a mask of contexts that could pass the test, given their total and distinct next-token counts."""
        # If no next token repeats, the divergence is known in advance and is the same for all longer contexts.
        may_pass = (totals > followers) | (
            log((1 + self.discount) / 2) >= self.min_divergence
        )
        return (totals >= self.min_count) & may_pass


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte chunk hashes, mixing later chunks with their offset."""
    # XOR swaps space and zero bytes. No word then contains a zero, so zero padding preserves a chunk's length.
    packed = np.zeros(len(data) // 8 + 2, "<u8")
    np.bitwise_xor(data, ord(" "), out=packed.view(np.uint8)[: len(data)])

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        idx = starts >> 3
        bit_offsets = (starts.view(np.uint64) & 7) << 3
        chunks = packed.take(idx) >> bit_offsets
        chunks |= packed[1:].take(idx) << 64 - bit_offsets
        chunks &= _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks)

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks + 1)
    np.add.at(
        hashes,
        word_idx,
        mix64(
            hash_chunks(starts[word_idx] + offsets, sizes[word_idx] - offsets)
            + offsets.view(np.uint64)
        ),
    )
    return hashes


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the ASCII-lowercased words, with an end token after each text, and the text offsets."""
    # Append a placeholder word to each text to reserve a position for its end token.
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in ("", ". ", " ")
    )
    data, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(prefix, pc.ascii_lower(texts), suffix, separator)
    )
    whitespace_idx = np.flatnonzero(
        (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    )
    starts = whitespace_idx[:-1] + 1
    sizes = whitespace_idx[1:] - starts
    word_idx = np.flatnonzero(sizes > 0)
    starts = starts.take(word_idx)
    tokens = _hash_words(data, starts, sizes.take(word_idx))
    offsets = starts.searchsorted(byte_offsets)
    tokens[offsets[1:] - 1] = _END_TOKEN
    return tokens, offsets


def _preceding_tokens(
    tokens: np.ndarray, positions: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the tokens preceding each position, most recent first."""
    history = [tokens.take(positions - 1)]
    for lag in range(2, depth + 1):
        lagged = tokens.take(positions - lag, mode="wrap")
        lagged[(history[-1] == _END_TOKEN) | (history[-1] == _PAD_TOKEN)] = _PAD_TOKEN
        history.append(lagged)
    return history


def _extend_contexts(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each context with one more token to get a longer context or a cell. Tokens are already well mixed."""
    return (contexts >> 32 ^ contexts) * GOLDEN_GAMMA + tokens


def _context_hashes(history: list[np.ndarray]) -> list[np.ndarray]:
    """Return the context hashes for each position, from the empty context to the longest."""
    contexts = [np.zeros_like(history[0])]
    for tokens in history:
        contexts.append(_extend_contexts(contexts[-1], tokens))
    return contexts


def _hash_to_slot(hashes: np.ndarray, num_slots: int | np.ndarray) -> np.ndarray:
    return (hashes >> 33).view(np.int64) * num_slots >> 31


def _lookup_counts(
    query_cells: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.append(counts, 0)[find_hashes(query_cells, cells)]


def _unpack_cells(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_field(blocks, "cell"), unpack_counts(
        blocks, "count", block_sizes(blocks, "cell")
    )


def _unpack_weights(blocks: pa.Table) -> np.ndarray:
    return unpack_counts(
        blocks, "weight", block_sizes(blocks, "word", np.uint16)
    ).astype(float)


def _base_probability(
    counts: np.ndarray, total: int, vocab_size: np.ndarray | int
) -> np.ndarray:
    return (counts + PSEUDO_COUNT) / (total + PSEUDO_COUNT * (vocab_size + 1))


def _smoothed_probability(
    counts: np.ndarray,
    total: np.ndarray,
    followers: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Return the probability of a token seen `counts` times after a context with `followers` distinct next tokens."""
    return (
        np.maximum(counts - discount, 0) + (1 + discount) * followers * parent_probs
    ) / (total + followers)


def _sample_texts(texts: DataFrame, stride: int) -> DataFrame:
    """Sample texts for size estimation. `share` is each text's length-dependent sampling probability."""
    fraction = least((octet_length("text") + 1) / (_BYTES_PER_PROBE * stride), lit(1.0))
    return texts.select("text", fraction.alias("share")).filter(
        rand(seed=0) < col("share")
    )


def _sample_token_positions(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sampled texts' tokens and random positions, each representing `stride` tokens of the corpus."""
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        tokens, offsets = _tokenize(chunk["text"])
        rng = np.random.default_rng(tokens.sum())
        row_idx = parent_indices(
            sizes_to_offsets(
                rng.poisson(np.diff(offsets) / (stride * chunk["share"].to_numpy()))
            )
        )
        yield tokens, rng.integers(offsets[row_idx], offsets[row_idx + 1])


def _sample_contexts(
    batches: Iterator[pa.RecordBatch], depth: int, stride: int
) -> Iterator[pa.RecordBatch]:
    for tokens, positions in _sample_token_positions(batches, stride):
        history = _preceding_tokens(tokens, positions, depth)
        contexts = np.array(_context_hashes(history)).view(np.int64)
        is_valid = np.array(history) != _PAD_TOKEN
        yield pa.record_batch({"context": contexts[0], "parent": contexts[0]})
        yield pa.record_batch(
            {"context": contexts[1:][is_valid], "parent": contexts[:-1][is_valid]}
        )


@dataclass(frozen=True)
class ShardLayout:
    """How tokens are partitioned and encoded. Holds a fixed-size table and at most a few numbers per shard.

    Attributes:
        trunk: Trunk context hashes in ascending order, so the empty context comes first.
        parents: Index of each context's parent in `trunk`.
        stride: One in this many tokens is sampled to estimate sizes.
        codes: Dictionary of frequent tokens, shuffled as two bytes instead of eight. Set once the trunk is counted.
    """

    depth: int
    shards: int
    stride: int
    trunk: np.ndarray
    parents: np.ndarray
    codes: Broadcast | None = None

    @property
    def buckets(self) -> int:
        """Number of hash buckets for the trunk cells."""
        return ceil(self.shards / _SHARDS_PER_BUCKET)

    @property
    def history(self) -> list[str]:
        return [f"back{i + 1}" for i in range(self.depth)]

    def tokens_in(self, blocks: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Decode a shard's blocks into tokens and their history."""
        words, *history = (
            decoded(blocks, name, self.codes.value) for name in ["word", *self.history]
        )
        return words, history

    def waves(self, max_waves: int) -> list[range]:
        num_waves = min(max_waves, ceil(self.shards / _MIN_SHARDS_PER_WAVE))
        return [
            range(i * self.shards // num_waves, (i + 1) * self.shards // num_waves)
            for i in range(num_waves)
        ]

    def shards_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's shard. Tokens with no context outside the trunk are partitioned by cell."""
        keys = np.roll(tokens, 1)
        active_idx = np.flatnonzero(find_hashes(keys, self.trunk) >= 0)
        contexts = oldest = keys.take(active_idx)
        for lag in range(1, self.depth + 1):
            can_extend = (oldest != _END_TOKEN) & (lag < self.depth)
            oldest = tokens.take(active_idx - can_extend * (lag + 1), mode="wrap")
            keys[active_idx] = contexts = _extend_contexts(contexts, oldest)
            match_idx = np.flatnonzero(
                can_extend & (find_hashes(contexts, self.trunk) >= 0)
            )
            active_idx = active_idx[match_idx]
            contexts = contexts[match_idx]
            oldest = oldest[match_idx]
        return _hash_to_slot(keys, self.shards)

    def trunk_cells(
        self, words: np.ndarray, history: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every trunk cell occurrence and the index of its context in the trunk."""
        contexts = _ROOT_CONTEXT
        active_idx = np.arange(len(words))
        cells = [_extend_contexts(_ROOT_CONTEXT, words)]
        context_ids = [np.zeros(len(words), np.int32)]
        for tokens in history:
            trunk_idx = find_hashes(
                _extend_contexts(contexts, tokens[active_idx]), self.trunk
            )
            match_idx = np.flatnonzero(trunk_idx >= 0)
            active_idx = active_idx[match_idx]
            trunk_idx = trunk_idx[match_idx]
            contexts = self.trunk[trunk_idx]
            cells.append(_extend_contexts(contexts, words[active_idx]))
            context_ids.append(trunk_idx)
        return np.concatenate(cells), np.concatenate(context_ids)


def _plan_layout(texts: DataFrame, depth: int) -> ShardLayout:
    """Plan the shard layout from a sample. Contexts estimated to fill most of a shard form the trunk."""
    stride = max(1, _SHARD_TOKENS // _PROBES_PER_SHARD)
    sample_contexts = partial(_sample_contexts, depth=depth, stride=stride)
    samples = _sample_texts(texts, stride).mapInArrow(
        sample_contexts, "context long, parent long"
    )
    counts = samples.groupBy("context", "parent").count()
    with saved(counts.filter(col("count") >= _PROBES_PER_SHARD * 3 // 4)) as frequent:
        contexts, parents, sizes = (
            column.to_numpy() for column in frequent.rows.toArrow().columns
        )
    trunk, unique_idx = np.unique(
        np.append(_ROOT_CONTEXT, contexts.view(np.uint64)), return_index=True
    )
    parents = np.searchsorted(
        trunk, np.append(_ROOT_CONTEXT, parents.view(np.uint64))[unique_idx]
    )
    return ShardLayout(
        depth, ceil(sizes.max(initial=1) / _PROBES_PER_SHARD), stride, trunk, parents
    )


def _count_trunk_cells(texts: DataFrame, layout: ShardLayout) -> Checkpoint:
    """Compute each bucket's trunk cell counts, partial sums per context, and most frequent (`common`) tokens."""

    def count_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Fields]]:
        for chunk in chunk_by_text_bytes(batches, _COUNTED_BYTES):
            tokens = np.concatenate(
                [
                    _tokenize(part["text"])[0]
                    for part in chunk_by_text_bytes([chunk], _CHUNK_BYTES)
                ]
            )
            cells, contexts = layout.trunk_cells(
                tokens, _preceding_tokens(tokens, np.arange(len(tokens)), layout.depth)
            )
            unique_idx, cell_ids = factorize_hashes(cells)
            fields = {
                "cell": cells[unique_idx],
                "count": downcast_counts(np.bincount(cell_ids)),
                "context": downcast_counts(contexts[unique_idx]),
            }
            yield _hash_to_slot(fields["cell"], layout.buckets), fields

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        cells, counts = _unpack_cells(blocks)
        unique_idx, cell_ids = factorize_hashes(cells)
        cells = cells[unique_idx]
        counts = np.bincount(cell_ids, counts)
        contexts = unpack_counts(blocks, "context", block_sizes(blocks, "cell"))[
            unique_idx
        ]
        totals = np.bincount(contexts, counts).astype(np.int64)
        followers = np.bincount(contexts)
        context_idx = np.flatnonzero(followers)
        unigram_idx = np.flatnonzero(contexts == 0)
        unigram_idx = unigram_idx[np.argsort(-counts[unigram_idx])]
        common_idx = unigram_idx[
            np.unique(
                (cells[unigram_idx] >> CODE_SHIFT).astype(np.uint16), return_index=True
            )[1]
        ]
        bucket = {
            "key": blocks["key"][:1],
            "cell": [cells.tobytes()],
            "count": [downcast_counts(counts).tobytes()],
        }
        stats = {
            "context": [context_idx],
            "total": [totals[context_idx]],
            "followers": [followers[context_idx]],
        }
        return pa.table(
            {
                **bucket,
                **stats,
                "common": [cells[common_idx].view(np.int64)],
                "times": [counts[common_idx]],
            }
        )

    coalesced = texts.coalesce(
        choose_num_partitions(texts, layout.shards, _SHARDS_PER_READER)
    )
    partial_counts = coalesced.mapInArrow(
        lambda batches: partition_stream_into_blocks(count_cells(batches)),
        block_schema("cell", "count", "context"),
    )
    stats_schema = "context array<long>, total array<long>, followers array<long>"
    schema = f"{block_schema('cell', 'count')}, {stats_schema}, common array<long>, times array<double>"
    return saved(
        by_key(partial_counts, layout.buckets).applyInArrow(aggregate_bucket, schema)
    )


def _with_token_codes(layout: ShardLayout, trunk: Checkpoint) -> ShardLayout:
    """Return the layout with a broadcast dictionary that assigns each code to its most frequent candidate token."""
    candidates = trunk.rows.select(inline(arrays_zip("common", "times")))
    top_tokens = candidates.groupBy(shiftright("common", CODE_SHIFT)).agg(
        max_by("common", "times").alias("token")
    )
    code_table = build_code_table(
        top_tokens.select("token").toArrow()["token"].to_numpy().view(np.uint64)
    )
    return replace(
        layout, codes=trunk.rows.sparkSession.sparkContext.broadcast(code_table)
    )


def _trunk_sums(
    partial_sums: DataFrame, layout: ShardLayout, *fields: str
) -> np.ndarray:
    """Sum each field by trunk context. The fields are array columns aligned with `context`."""
    aggregated = (
        partial_sums.select(inline(arrays_zip("context", *fields)))
        .groupBy("context")
        .sum(*fields)
        .toArrow()
    )
    sums = np.zeros((len(fields), len(layout.trunk)))
    sums[:, aggregated["context"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return sums


def _build_token_blocks(
    texts: DataFrame,
    layout: ShardLayout,
    wave: range,
    split_offsets: np.ndarray | None = None,
) -> DataFrame:
    """Pack a wave's tokens and their history into blocks, deduplicated per chunk with the count in `weight`.

    With `split_offsets`, tokens keep their `row` and each shard is split across the key range given by its offsets.
    """

    def partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Fields]]:
        for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
            tokens, offsets = _tokenize(chunk["text"])
            keys = layout.shards_of(tokens)
            positions = np.flatnonzero((keys >= wave.start) & (keys < wave.stop))
            keys = keys[positions]
            history = _preceding_tokens(tokens, positions, layout.depth)
            fields = {**dict(zip(layout.history, history)), "word": tokens[positions]}
            dedup_keys = _extend_contexts(_context_hashes(history)[-1], fields["word"])
            if split_offsets is not None:
                fields["row"] = np.repeat(
                    chunk["row"].to_numpy().view(np.uint64),
                    np.diff(positions.searchsorted(offsets)),
                )
                dedup_keys = _extend_contexts(dedup_keys, fields["row"])
                keys = split_offsets[keys] + _hash_to_slot(
                    dedup_keys, split_offsets[keys + 1] - split_offsets[keys]
                )
            unique_idx, group_ids = factorize_hashes(dedup_keys)
            weights = downcast_counts(np.bincount(group_ids))
            yield keys[unique_idx], {
                **{name: values[unique_idx] for name, values in fields.items()},
                "weight": weights,
            }

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in partition_stream_into_blocks(partition_tokens(batches)):
            yield from dictionary_encode_blocks(
                pa.table(blocks), token_cols, layout.codes.value
            ).to_batches()

    token_cols = [*layout.history, "word"]
    schema = block_schema(
        *token_cols,
        *([] if split_offsets is None else ["row"]),
        "weight",
        *[f"rare_{name}" for name in token_cols],
    )
    num_partitions = choose_num_partitions(
        texts,
        layout.shards if split_offsets is None else int(split_offsets[-1]),
        _SHARDS_PER_READER,
    )
    return texts.coalesce(num_partitions).mapInArrow(encode_blocks, schema)


def _lookup_trunk_counts(
    grouped_tokens: GroupedData, trunk: Checkpoint, layout: ShardLayout
) -> DataFrame:
    """For each group key, return blocks with the `count` of every known trunk `cell` that its tokens reference."""

    def build_requests(blocks: pa.Table) -> pa.Table:
        cells, _ = layout.trunk_cells(*layout.tokens_in(blocks))
        cells.sort()
        cells = cells[is_run_start(cells)]
        requests = pack_blocks(_hash_to_slot(cells, layout.buckets), {"cell": cells})
        return requests.append_column(
            "asker", pa.repeat(blocks["key"][0], len(requests))
        )

    def resolve_requests(requests: pa.Table, bucket: pa.Table) -> pa.Table:
        cells = unpack_field(requests, "cell")
        requester_keys = np.repeat(
            requests["asker"].to_numpy(), block_sizes(requests, "cell")
        )
        counts = _lookup_counts(cells, *_unpack_cells(bucket))
        match_idx = np.flatnonzero(counts > 0)
        return pack_blocks(
            requester_keys[match_idx],
            {"cell": cells[match_idx], "count": downcast_counts(counts[match_idx])},
        )

    group_by_bucket = partial(by_key, keys=layout.buckets, per_task=24)
    requests = group_by_bucket(
        grouped_tokens.applyInArrow(
            build_requests, f"{block_schema('cell')}, asker int"
        )
    )
    buckets = group_by_bucket(trunk.rows.select("key", "cell", "count"))
    return requests.cogroup(buckets).applyInArrow(
        resolve_requests, block_schema("cell", "count")
    )


class _TreeLevel(NamedTuple):
    """A shard's contexts and cells at one depth. For each cell, `owner` indexes its context and `word` its token."""

    contexts: np.ndarray
    parents: np.ndarray
    followers: np.ndarray
    trunk_no: np.ndarray
    divergence: np.ndarray
    is_tested: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    counts: np.ndarray


def _grow_levels(
    blocks: pa.Table,
    known: pa.Table,
    layout: ShardLayout,
    sizes: np.ndarray,
    options: TreeOptions,
) -> tuple[list[_TreeLevel], np.ndarray]:
    """Build a shard's levels (from depth 1) and vocabulary. Divergences of trunk contexts are partial sums.

    The Kullback-Leibler divergence is a leave-one-out estimate. Computed from raw counts, it would be large for any
    context followed by rare words.
    """
    (words, history), weights, trunk_cells = (
        layout.tokens_in(blocks),
        _unpack_weights(blocks),
        _unpack_cells(known),
    )
    unique_idx, word_ids = factorize_hashes(words)
    vocabulary = words[unique_idx]
    global_counts = _lookup_counts(
        _extend_contexts(_ROOT_CONTEXT, vocabulary), *trunk_cells
    )
    loo_probs = _base_probability(
        global_counts - 1, sizes[0, 0] - 1, sizes[1, 0] - (global_counts == 1)
    )[word_ids]

    levels = []
    contexts = _ROOT_CONTEXT
    active_idx = np.arange(len(words))
    parent_ids = np.zeros(len(words), np.int64)
    for tokens in history:
        lagged = tokens[active_idx]
        extended = _extend_contexts(contexts[parent_ids], lagged)
        unique_idx, context_ids = factorize_hashes(extended)
        trunk_idx = find_hashes(extended[unique_idx], layout.trunk)

        # Most long contexts are too rare to be tested, so skip counting their cells.
        is_frequent = (
            np.bincount(context_ids, weights[active_idx]) >= options.min_count
        ) | (trunk_idx >= 0)
        frequent_idx = np.flatnonzero(is_frequent)
        keep_idx = np.flatnonzero(is_frequent.take(context_ids))
        contexts = extended[unique_idx[frequent_idx]]
        parents = parent_ids[unique_idx[frequent_idx]]
        trunk_idx = trunk_idx[frequent_idx]
        context_ids = sizes_to_offsets(is_frequent).take(context_ids[keep_idx])
        active_idx = active_idx[keep_idx]
        lagged = lagged[keep_idx]
        loo_probs = loo_probs[keep_idx]

        unique_idx, cell_ids = distinct(
            context_ids * len(vocabulary) + word_ids[active_idx]
        )
        cell_contexts = context_ids[unique_idx]
        cell_words = word_ids[active_idx[unique_idx]]
        parent_probs = loo_probs[unique_idx]
        counts = np.bincount(cell_ids, weights[active_idx])
        global_counts = counts.copy()
        totals = np.bincount(cell_contexts, counts)
        followers = np.bincount(cell_contexts)

        totals[trunk_idx >= 0], followers[trunk_idx >= 0] = sizes[
            :, trunk_idx[trunk_idx >= 0]
        ]
        if len(trunk_cell_idx := np.flatnonzero(trunk_idx[cell_contexts] >= 0)):
            global_counts[trunk_cell_idx] = _lookup_counts(
                _extend_contexts(
                    contexts[cell_contexts[trunk_cell_idx]],
                    vocabulary[cell_words[trunk_cell_idx]],
                ),
                *trunk_cells,
            )

        is_tested = options.tests(totals, followers)
        tested_idx = np.flatnonzero(is_tested[cell_contexts])
        cell_probs = np.zeros(len(cell_contexts))
        tested_contexts = cell_contexts[tested_idx]
        loo_counts = global_counts[tested_idx] - 1
        parent_probs = parent_probs[tested_idx]
        cell_probs[tested_idx] = _smoothed_probability(
            loo_counts,
            totals[tested_contexts] - 1,
            followers[tested_contexts] - (loo_counts == 0),
            parent_probs,
            options.discount,
        )
        divergence = np.bincount(
            tested_contexts,
            counts[tested_idx]
            / totals[tested_contexts]
            * np.log(cell_probs[tested_idx] / parent_probs),
            len(contexts),
        )
        levels.append(
            _TreeLevel(
                contexts,
                parents,
                followers,
                trunk_idx,
                divergence,
                is_tested,
                cell_contexts,
                cell_words,
                counts,
            )
        )
        extend_idx = np.flatnonzero(is_tested[context_ids] & (lagged != _END_TOKEN))
        active_idx = active_idx[extend_idx]
        parent_ids = context_ids[extend_idx]
        loo_probs = cell_probs[cell_ids[extend_idx]]
    return levels, vocabulary


def _prune_levels(
    levels: list[_TreeLevel], vocabulary: np.ndarray, options: TreeOptions
) -> dict[str, list]:
    """Return a shard's retained `branches` and its partial `divergence` and `children` sums for trunk contexts.

    Contexts that diverge from their parents are retained, along with their ancestors.
    """
    branches = []
    trunk_stats = []
    required_parents = np.zeros(0, np.int64)
    for level in reversed(levels):
        child_counts = np.bincount(required_parents, minlength=len(level.contexts))
        is_trunk = level.trunk_no >= 0
        retained = (
            level.is_tested & (level.divergence >= options.min_divergence)
            | (child_counts > 0)
        ) & ~is_trunk
        cell_idx = np.flatnonzero(retained[level.owner])
        required_parents = level.parents[retained]
        branches.append(
            (
                level.contexts[retained],
                level.followers[retained],
                level.word[cell_idx],
                level.counts[cell_idx],
            )
        )
        trunk_stats.append(
            (
                level.trunk_no[is_trunk].astype(int),
                level.divergence[is_trunk].astype(float),
                child_counts[is_trunk],
            )
        )
    contexts, followers, word_ids, counts = map(np.concatenate, zip(*branches))
    is_used = np.bincount(word_ids, minlength=len(vocabulary)) > 0
    fields = {
        "followers": followers,
        "words": (np.cumsum(is_used) - 1)[word_ids],
        "counts": counts,
    }
    downcast_fields = {name: downcast_counts(values) for name, values in fields.items()}
    return {
        "branches": [
            compress_fields(
                {
                    "contexts": contexts,
                    "vocabulary": vocabulary[is_used],
                    **downcast_fields,
                }
            )
        ],
        "n_contexts": [len(contexts)],
        **{
            name: [np.concatenate(parts)]
            for name, parts in zip(
                ["context", "divergence", "children"], zip(*trunk_stats)
            )
        },
    }


def _retained_trunk_mask(
    shards: DataFrame, layout: ShardLayout, sizes: np.ndarray, options: TreeOptions
) -> np.ndarray:
    """Return a mask of retained trunk contexts, using the same test as for the branches."""
    divergence, child_counts = _trunk_sums(shards, layout, "divergence", "children")
    retained = (child_counts > 0) | (
        options.tests(*sizes) & (divergence >= options.min_divergence)
    )
    retained[0] = True
    for _ in range(layout.depth):
        retained[layout.parents[retained]] = True
    return retained


def _score_blocks(
    blocks: pa.Table,
    known: pa.Table,
    layout: ShardLayout,
    sizes: np.ndarray,
    retained: np.ndarray,
    discount: float,
) -> Fields:
    """Score the tokens in the blocks and return partial sums per row, ordered by row hash."""
    tables = [(layout.trunk[retained], *sizes[:, retained], *_unpack_cells(known))]
    for branch in map(expanded, known["branches"].drop_null().to_pylist()):
        cell_contexts = parent_indices(sizes_to_offsets(branch["followers"]))
        cells = _extend_contexts(
            branch["contexts"][cell_contexts], branch["vocabulary"][branch["words"]]
        )
        tables.append(
            (
                branch["contexts"],
                np.bincount(cell_contexts, branch["counts"]),
                branch["followers"],
                cells,
                branch["counts"],
            )
        )
    contexts, totals, followers, cells, counts = map(np.concatenate, zip(*tables))

    (words, history), weights = layout.tokens_in(blocks), _unpack_weights(blocks)
    token_contexts = np.concatenate(_context_hashes(history)[1:])
    states = [
        (np.flatnonzero(idx >= 0), idx[idx >= 0])
        for idx in np.split(find_hashes(token_contexts, contexts), layout.depth)
    ]
    query_cells = [
        _extend_contexts(_ROOT_CONTEXT, words),
        *(
            _extend_contexts(contexts[idx], words[positions])
            for positions, idx in states
        ),
    ]
    unigram_counts, *counts_by_depth = np.split(
        _lookup_counts(np.concatenate(query_cells), cells, counts),
        np.cumsum(list(map(len, query_cells)))[:-1],
    )
    base_probs = _base_probability(unigram_counts, *sizes[:, 0])
    probs = base_probs.copy()
    for (positions, idx), cell_counts in zip(states, counts_by_depth):
        probs[positions] = _smoothed_probability(
            cell_counts, totals[idx], followers[idx], probs[positions], discount
        )
    values = [
        words == _END_TOKEN,
        1,
        unigram_counts > 0,
        np.log10(base_probs),
        np.log10(probs),
    ]

    row_hashes = unpack_field(blocks, "row")
    idx, row_ids = distinct(row_hashes)
    sums = {
        name: np.bincount(row_ids, value * weights)
        for name, value in zip(_SUM_FIELDS, values)
    }
    return {
        "row": row_hashes[idx],
        **sums,
        **{name: downcast_counts(sums[name]) for name in _COUNTS},
    }


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree, with its `trunk` cells and retained `branches` checkpointed to shared storage.

    `sizes` holds each trunk context's total and distinct next-token counts; `retained` marks those kept after pruning.
    When used as a context manager, the model deletes its checkpoint files on exit.
    """

    layout: ShardLayout
    trunk: Checkpoint
    branches: tuple[Checkpoint, ...]
    sizes: np.ndarray
    retained: np.ndarray
    discount: float

    @classmethod
    def fit(
        cls, docs: DataFrame, options: TreeOptions = TreeOptions()
    ) -> SuffixTreeModel:
        """Fit on the full `text` of every row, including duplicates. A null text contributes only an end token.

        Thresholds are inclusive. With no training text, every token has probability 1.
        """
        texts = docs.select(text_or_empty().alias("text"))
        layout = _plan_layout(texts, options.max_depth)
        trunk = _count_trunk_cells(texts, layout)
        sizes = _trunk_sums(trunk.rows, layout, "total", "followers")
        layout = _with_token_codes(layout, trunk)

        def fit_shard(blocks: pa.Table, known: pa.Table) -> pa.Table:
            levels, vocabulary = _grow_levels(blocks, known, layout, sizes, options)
            return pa.table(
                {"key": blocks["key"][:1], **_prune_levels(levels, vocabulary, options)}
            )

        stats_schema = (
            "context array<long>, divergence array<double>, children array<long>"
        )
        schema = f"{block_schema('branches')}, n_contexts long, {stats_schema}"
        branches = []
        for wave in layout.waves(_FITTING_WAVES):
            grouped_tokens = by_key(_build_token_blocks(texts, layout, wave), len(wave))
            shards = grouped_tokens.cogroup(
                by_key(_lookup_trunk_counts(grouped_tokens, trunk, layout), len(wave))
            )
            branches.append(
                saved(
                    shards.applyInArrow(fit_shard, schema), contexts=F.sum("n_contexts")
                )
            )
        retained = _retained_trunk_mask(
            union_all(checkpoint.rows for checkpoint in branches),
            layout,
            sizes,
            options,
        )
        return cls(layout, trunk, tuple(branches), sizes, retained, options.discount)

    @property
    def train_tokens(self) -> int:
        return int(self.sizes[0, 0])

    @property
    def n_contexts(self) -> int:
        """Number of contexts in the tree, including the empty context."""
        return int(self.retained.sum()) + sum(
            checkpoint.measures["contexts"] or 0 for checkpoint in self.branches
        )

    def _parts(self, texts: DataFrame) -> np.ndarray:
        """Return each shard's split offsets, since the scored texts may load it more than the training texts did."""
        layout = self.layout

        def sample_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokens, positions in _sample_token_positions(batches, layout.stride):
                yield pa.record_batch({"shard": layout.shards_of(tokens)[positions]})

        samples = _sample_texts(texts, layout.stride).mapInArrow(
            sample_shards, "shard long"
        )
        with saved(samples.groupBy("shard").count()) as shard_counts:
            shards, sample_counts = (
                column.to_numpy() for column in shard_counts.rows.toArrow().columns
            )
        num_splits = np.ones(layout.shards, np.int64)
        num_splits[shards] += sample_counts // (2 * _PROBES_PER_SHARD)
        return sizes_to_offsets(num_splits)

    def _sums(
        self, texts: DataFrame, wave: range, split_offsets: np.ndarray
    ) -> Checkpoint:
        """Compute partial sums per `row` for the tokens in one wave."""
        layout = self.layout
        num_keys = int(split_offsets[wave.stop] - split_offsets[wave.start])
        score_blocks = partial(
            _score_blocks,
            layout=layout,
            sizes=self.sizes,
            retained=self.retained,
            discount=self.discount,
        )

        def score_and_partition_by_row(blocks: pa.Table, known: pa.Table) -> pa.Table:
            sums = score_blocks(blocks, known)
            return pack_blocks(_hash_to_slot(sums["row"], num_keys), sums)

        def sum_by_row(blocks: pa.Table) -> pa.Table:
            row_hashes = unpack_field(blocks, "row", np.int64)
            sizes = block_sizes(blocks, "row")
            unique_idx, row_ids = factorize_hashes(row_hashes)
            counts = [
                np.bincount(row_ids, unpack_counts(blocks, name, sizes)).astype(
                    np.int64
                )
                for name in _COUNTS
            ]
            scores = [
                np.bincount(row_ids, unpack_field(blocks, name, np.float64))
                for name in _SCORES
            ]
            return pa.table(
                [row_hashes[unique_idx], *counts, *scores], ["row", *_SUM_FIELDS]
            )

        shard = col("key")
        offsets = from_json(lit(str(split_offsets.tolist())), "array<int>")
        wave_branches = union_all(
            checkpoint.rows for checkpoint in self.branches
        ).filter(shard.between(wave.start, wave.stop - 1))
        branches = wave_branches.select(
            explode(sequence(offsets[shard], offsets[shard + 1] - 1)).alias("key"),
            "branches",
        )
        grouped_tokens = by_key(
            _build_token_blocks(texts, layout, wave, split_offsets), num_keys
        )
        model_blocks = _lookup_trunk_counts(
            grouped_tokens, self.trunk, layout
        ).unionByName(branches, allowMissingColumns=True)
        sums = grouped_tokens.cogroup(by_key(model_blocks, num_keys)).applyInArrow(
            score_and_partition_by_row, block_schema("row", *_SUM_FIELDS)
        )
        schema = "row long, copies long, n_tokens long, n_known long, base_score double, score double"
        return saved(
            by_key(sums, num_keys, per_task=24).applyInArrow(sum_by_row, schema)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        Both scores are log10 probabilities of the full text including its end token: `base_score` uses no context,
        and `score` conditions each token on its state. A null text is just an end token. IDs may be null or
        duplicated, other columns are ignored, and empty input returns no rows. As in `fit`, `docs` must produce the
        same rows each time it is evaluated.
        """
        keyed_docs = docs.select(
            xxhash64("doc_id", text_or_empty()).alias("row"),
            "doc_id",
            text_or_empty().alias("text"),
        )
        texts = keyed_docs.select("row", "text")
        split_offsets = self._parts(texts)
        waves = self.layout.waves(_SCORING_WAVES)
        with ExitStack() as stack:
            partial_sums = union_all(
                stack.enter_context(self._sums(texts, wave, split_offsets)).rows
                for wave in waves
            )
            sums = partial_sums.groupBy("row").agg(
                *[F.sum(name).alias(name) for name in _SUM_FIELDS]
            )
            # Duplicate rows share a key and each adds one end token to `copies`, so divide to get per-row values.
            counts = [
                f"{name} div copies AS {name}" for name in ("n_tokens", "n_known")
            ]
            scores = [f"{name} / copies AS {name}" for name in _SCORES]
            return saved(
                keyed_docs.drop("text")
                .join(sums.hint("merge"), "row")
                .selectExpr("doc_id", *counts, *scores)
            ).rows

    def __enter__(self) -> SuffixTreeModel:
        return self

    def __exit__(self, *exc_info) -> None:
        for checkpoint in (self.trunk, *self.branches):
            checkpoint.discard()
        self.layout.codes.unpersist()
