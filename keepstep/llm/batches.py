"""Task-local operations on flat Arrow and NumPy arrays, processing texts in bounded chunks.

Sequences are stored as one flat array plus `offsets`: sequence `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are delimited by ASCII whitespace. Java uses a lookup table for listed characters, but not for ranges.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that each output bit depends on every input bit."""
    result = values >> 30
    result ^= values
    result *= _MIX_MULTIPLIERS[0]
    result ^= result >> 27
    result *= _MIX_MULTIPLIERS[1]
    result ^= result >> 31
    return result


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)`."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset, excluding the last seven offsets."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of bytes matching a pattern with one character class.

    Attributes:
        bounds: The offsets that delimit each text's words.
    """

    def __init__(self, texts: pa.Array, pattern: str = WORD_PATTERN) -> None:
        self._data, text_offsets = flatten_bytes(texts)
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        self._inside = np.ones(len(self._data), bool)
        # Comparing against the few delimiter ranges is much faster than a per-byte lookup.
        for delimiter_range in re.finditer(
            b"\0+", bytes(byte in word_bytes for byte in range(256))
        ):
            self._inside &= self._data - delimiter_range.start() >= len(
                delimiter_range[0]
            )
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._sizes = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, text_offsets)

    def strings(self) -> pa.Array:
        return to_binary_array(self._data[self._inside], sizes_to_offsets(self._sizes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word: the sum of position-dependent hashes of its 8-byte chunks."""
        uint64_view = sliding_uint64_view(
            np.concatenate([self._data, np.zeros(7, np.uint8)])
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self._starts, self._sizes)
        long_word_indices = np.flatnonzero(self._sizes > 8)
        num_extra_chunks = (self._sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(num_extra_chunks), num_extra_chunks + 1
        )
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self._starts[word_indices] + chunk_offsets,
                self._sizes[word_indices] - chunk_offsets,
            ),
        )
        return hashes


def chunk_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into balanced chunks with a total size of at most `limit` plus one row. Rows are never split."""
    offsets = sizes_to_offsets(sizes)
    chunk_ids = offsets[:-1] * (offsets[-1] // limit + 1) // (offsets[-1] + 1)
    for start, end in pairwise([*np.flatnonzero(is_run_start(chunk_ids)), len(batch)]):
        yield batch.slice(start, end - start)


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in chunks of about `limit` bytes of `text`."""
    for batch in batches:
        yield from chunk_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer key. The caller must bound group sizes."""
    slices, current_key = [], None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(keys)), len(batch)]):
            if slices and keys[start] != current_key:
                yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if slices:
        yield pa.concat_batches(slices)
