"""Detect benchmark contamination in a training corpus by binary search over suffix arrays of the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. All benchmark suffixes are
searched at once, one word deeper per iteration, until each reaches its longest match. Training text is never
shuffled: the benchmark is broadcast to the shards in blocks sized by bytes.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.frames import union_all
from keepstep.llm.arrays import covered, merge_spans, or_empty
from keepstep.llm.batches import (
    TokenizedTexts,
    index_in,
    is_run_start,
    parent_indices,
    concat_ranges,
    chunk_by_text_bytes,
)
from keepstep.llm.corpus import TEXT_KEY, saved, text_key, text_or_empty, join_as_struct

WINDOW_WORDS = 10
BLOCK_BYTES = 2**21

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased for comparison.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SHARD_BYTES = 2**22
# Terminates every text and replaces words outside the benchmark vocabulary. It matches nothing, not even itself.
_SENTINEL_ID = 0


def _encode_words(
    words: TokenizedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids, with a sentinel after each text, and the text boundary offsets."""
    word_ids = index_in(words.strings(), vocabulary) + 1
    return np.insert(
        word_ids, words.bounds[1:], _SENTINEL_ID
    ), words.bounds + np.arange(len(words.bounds))


class _BenchmarkBlock:
    """An encoded block of benchmark items. Each word starts a suffix to search for."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(
            pc.ascii_lower(items["text"].combine_chunks()), _WORD_PATTERN
        )
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = words.strings().unique()
        self.words, self.bounds = _encode_words(words, self.vocabulary)
        self.item_of_word = parent_indices(self.bounds)
        self.windows = np.minimum(np.diff(words.bounds), window)


class SuffixArray:
    """A suffix array over sentinel-terminated word ids, built by prefix doubling."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self.order = np.flatnonzero(words != _SENTINEL_ID)
        # Each sentinel gets a unique rank below all words, so comparisons never continue past a sentinel.
        ranks = np.arange(len(words))
        tied = np.arange(len(self.order))
        keys = words[self.order]
        prefix_length = 1
        while len(tied):
            sort_order = np.argsort(keys)
            self.order[tied] = self.order[tied[sort_order]]
            is_group_start = is_run_start(keys[sort_order])
            ranks[self.order[tied]] = len(words) + np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            keys = (
                ranks[self.order[tied]] << 32 | ranks[self.order[tied] + prefix_length]
            )
            prefix_length *= 2

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) // 2
            middle_words = self._words.take(
                self.order.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = (middle_words < targets) & (low < high)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low

    def search(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1, the suffixes of `words` that still match, and their ranges in `order`."""
        suffixes = np.flatnonzero((words != _SENTINEL_ID) & (len(self.order) > 0))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        for depth in count():
            if not len(suffixes):
                return
            targets = words[suffixes + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            is_match = (low < high) & (targets != _SENTINEL_ID)
            suffixes = suffixes[is_match]
            low = low[is_match]
            high = high[is_match]
            yield depth + 1, suffixes, low, high


def _find_shard_passages(
    shard: pa.RecordBatch, items: _BenchmarkBlock
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal word spans covered by matching n-grams, per document and benchmark item."""
    words, bounds = _encode_words(
        TokenizedTexts(pc.ascii_lower(shard["text"]), _WORD_PATTERN), items.vocabulary
    )
    suffix_array = SuffixArray(words)
    longest = np.zeros(len(words), np.int64)
    hits = []
    for length, suffixes, low, high in suffix_array.search(items.words):
        item_idx = items.item_of_word[suffixes]
        # Suffixes with a common prefix share a range. Deduplicate so that it is read only once per item.
        item_idx, low, high = np.unique(
            np.stack([item_idx, low, high])[:, length >= items.windows[item_idx]],
            axis=1,
        )
        item_idx = np.repeat(item_idx, high - low)
        positions = suffix_array.order[concat_ranges(low, high)]
        longest[positions] = length
        hits.append((item_idx << 32 | positions)[length == items.windows[item_idx]])
    if not any(map(len, hits)):
        return
    hits = np.sort(np.concatenate(hits))
    item_idx, positions = np.divmod(hits, 2**32)
    run_starts = np.flatnonzero(
        np.append(True, np.diff(hits) > items.windows[item_idx[1:]])
    )
    rows = np.searchsorted(bounds, positions[run_starts], "right") - 1
    yield pa.record_batch(
        {
            TEXT_KEY: shard[TEXT_KEY].take(rows),
            "item_id": items.ids.take(item_idx[run_starts]),
            "start": positions[run_starts] - bounds[rows],
            "end": np.maximum.reduceat(positions + items.windows[item_idx], run_starts)
            - bounds[rows],
            "longest": np.maximum.reduceat(longest[positions], run_starts),
        }
    )


def _find_shard_longest_matches(
    shard: pa.RecordBatch, items: _BenchmarkBlock
) -> Iterator[pa.RecordBatch]:
    """Yield each benchmark suffix's longest match in the shard, breaking ties by lowest `doc_id`, then position."""
    shard = shard.sort_by("doc_id")
    words, bounds = _encode_words(
        TokenizedTexts(pc.ascii_lower(shard["text"]), _WORD_PATTERN), items.vocabulary
    )
    suffix_array = SuffixArray(words)
    best = np.zeros((3, len(items.words)), np.int64)
    for length, suffixes, low, high in suffix_array.search(items.words):
        best[:, suffixes] = np.full_like(low, length), low, high
    suffixes = np.flatnonzero(best[0])
    ranges, range_idx = np.unique(best[1:, suffixes], axis=1, return_inverse=True)
    positions = np.array(
        [suffix_array.order[low:high].min() for low, high in ranges.T], np.int64
    )[range_idx]
    rows = np.searchsorted(bounds, positions, "right") - 1
    item_idx = items.item_of_word[suffixes]
    yield pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(rows),
            "item_id": items.ids.take(item_idx),
            "item_word": suffixes - items.bounds[item_idx],
            "length": best[0, suffixes],
            "doc_word": positions - bounds[rows],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: Broadcast, window: int, report: Callable
) -> Iterator[pa.RecordBatch]:
    items = _BenchmarkBlock(block.value, window)
    for shard in chunk_by_text_bytes(batches, _SHARD_BYTES):
        yield from report(shard, items)


@contextmanager
def _search_corpus(
    texts: DataFrame,
    benchmark: DataFrame,
    report: Callable,
    fields: str,
    window: int,
    block_bytes: int,
) -> Iterator[DataFrame]:
    """Apply `report` to every shard and benchmark block and yield the union. Scans the texts once per block."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    schema = f"{texts.drop('text').schema.toDDL()}, {benchmark.select('item_id').schema.toDDL()}, {fields}"
    with ExitStack() as stack:
        items = stack.enter_context(
            saved(benchmark.select("item_id", text_or_empty().alias("text")).distinct())
        )
        num_blocks = items.size // block_bytes + 1
        results = []
        for block_idx in range(num_blocks):
            block_df = items.rows.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
            )
            block = texts.sparkSession.sparkContext.broadcast(block_df.toArrow())
            search = partial(_search_shards, block=block, window=window, report=report)
            results.append(
                stack.enter_context(saved(texts.mapInArrow(search, schema))).rows
            )
            block.unpersist()
        yield union_all(results)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> Checkpoint:
    texts = docs.select(text_key(), text_or_empty().alias("text"))
    passages = sort_array(collect_set(struct("start", "end", "item_id"))).alias(
        "passages"
    )
    with _search_corpus(
        texts,
        benchmark,
        _find_shard_passages,
        "start long, end long, longest long",
        window,
        block_bytes,
    ) as matches:
        return saved(
            matches.groupBy(TEXT_KEY).agg(passages, F.max("longest").alias("longest"))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag spans that match `window` consecutive words of a benchmark item, or all words of a shorter item.

    The benchmark has the columns `item_id` and `text`. Adds `n_words`; `passages`, the word spans matched by each
    item; `n_hit`, the number of words in any span; the sorted `item_ids`; `longest_match`, the length of the longest
    word sequence shared with a matched item; and `contaminated`. Existing columns with these names are overwritten,
    and all others are preserved.

    Every row is returned and evaluated on its full text only, regardless of its id or any duplicates. Null text is
    treated as empty in both inputs. An empty benchmark flags nothing. Items that share an id count as one, and an
    item with a null id flags documents but is omitted from `item_ids`. `block_bytes` never affects the result.
    """
    match = col("__found")
    passages = or_empty(match["passages"])
    output_columns = {
        "n_words": regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long"),
        "passages": passages,
        "n_hit": covered(merge_spans(passages)),
        "item_ids": sort_array(array_distinct(array_compact(passages["item_id"]))),
        "longest_match": coalesce(match["longest"], lit(0)),
        "contaminated": match.isNotNull(),
    }
    joined = join_as_struct(
        docs, _find_contaminated_texts(docs, benchmark, window, block_bytes), "__found"
    )
    return joined.withColumns(output_columns).drop("__found")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    joined = join_as_struct(
        docs, _find_contaminated_texts(docs, benchmark, window, block_bytes), "__found"
    )
    return joined.filter(isnull("__found")).drop("__found")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the `length` of the longest corpus match starting at each `item_word` of each `item_id`.

    `doc_id` and `doc_word` locate the match. Ties are broken by lowest id (nulls last), then earliest position. Word
    positions are zero-based, and words absent from the corpus have no row. Tokenisation follows `find_contamination`.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    best = F.min(
        struct(-col("length"), isnull("doc_id"), "doc_id", "doc_word", "length")
    ).alias("best")
    fields = "item_word long, length long, doc_word long"
    with _search_corpus(
        texts, benchmark, _find_shard_longest_matches, fields, WINDOW_WORDS, block_bytes
    ) as matches:
        best_matches = matches.groupBy("item_id", "item_word").agg(best)
        return saved(
            best_matches.select(
                "item_id", "item_word", "best.length", "best.doc_id", "best.doc_word"
            )
        ).rows
