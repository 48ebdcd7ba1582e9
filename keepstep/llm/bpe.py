"""Byte-level BPE, with merge rounds vectorized across words.

The symbols of a chunk's words are stored in one flat array. Each round merges the lowest-ranked pair in every word,
then looks up the ranks of the new pairs by binary search over the sorted merge keys. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keepstep.functions.columns import columns
from keepstep.llm.arrays import or_empty
from keepstep.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    index_in,
    to_list_array,
    is_run_start,
    concat_ranges,
    chunk_by_size,
)
from keepstep.llm.corpus import valid_utf8_text

# The pre-tokenization pattern that GPT-2-style byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_RANK = np.iinfo(np.int32).max
_CHUNK_SIZE = 2**21


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix, suffix, dropout or stripping"
        )


def _segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return segment offsets, splitting before each space known to follow non-whitespace. No word crosses a split."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_indices - 1]
    lead_byte = data[space_indices - 2]
    # The preceding character is printable ASCII or in the range U+00C0 to U+07FF.
    is_boundary[space_indices] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary stored as flat arrays. Its size depends on the tokenizer file, not the corpus.

    Attributes:
        tokens: The bytes of each token, indexed by ID.
        byte_ids: The token ID of each single byte.
        pair_keys: The two token IDs of each merge packed into one integer, in ascending order.
        pair_ranks: The merge rank of each entry in `pair_keys`.
        merged_ids: The token ID produced by each merge, indexed by rank.
        added: The IDs of added tokens, such as end-of-text, which are matched whole before pre-tokenization.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a JSON file in the `tokenizers` format. Executors do not need access to the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        # A sentinel larger than every key keeps binary search results in bounds.
        keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        ranks = np.argsort(keys).astype(np.int32)
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=keys[ranks],
            pair_ranks=ranks,
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added=added_tokens,
        )

    def _ranks(
        self, symbols: np.ndarray, is_word_end: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index."""
        keys = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="clip"
        )
        encoded_keys = pc.dictionary_encode(keys)
        keys = encoded_keys.dictionary.to_numpy()
        key_indices = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_indices] == keys, self.pair_ranks[key_indices], _NO_RANK
        )
        return np.where(
            is_word_end[indices], _NO_RANK, ranks[encoded_keys.indices.to_numpy()]
        )

    def _merged(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte, or -1 if none starts there."""
        result = np.full(len(data), -1, np.int32)
        symbols, byte_offsets = self.byte_ids[data], np.arange(
            len(data), dtype=np.int32
        )
        is_word_end = np.zeros(len(data), bool)
        is_word_end[word_offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_word_end, byte_offsets)
        while len(symbols):
            offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_RANK
            result[byte_offsets[~is_active]] = symbols[~is_active]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            run_start = np.maximum.accumulate(
                np.where(
                    is_run_start(merge_indices - np.arange(len(merge_indices))),
                    merge_indices,
                    0,
                )
            )
            merge_indices = merge_indices[(merge_indices - run_start) % 2 == 0]
            symbols[merge_indices], is_word_end[merge_indices] = (
                self.merged_ids[ranks[merge_indices]],
                is_word_end[merge_indices + 1],
            )
            is_active[merge_indices + 1] = False
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            active_indices = np.flatnonzero(is_active)
            symbols, byte_offsets, is_word_end, ranks = (
                values[active_indices]
                for values in (symbols, byte_offsets, is_word_end, ranks)
            )
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(symbols, is_word_end, stale_indices)
        return result

    def _words(self, segments: pa.Array) -> pa.Array:
        """Pre-tokenize segments into words and added tokens that cover the input without gaps."""
        parts = segments.cast(pa.large_string()).to_numpy(False)
        if any(
            pc.any(pc.match_substring(segments, token)).as_py() for token in self.added
        ):
            longest_first = sorted(self.added, key=len, reverse=True)
            added_token_pattern = regex.compile(
                f"({'|'.join(map(regex.escape, longest_first))})"
            )
            parts = [
                part for segment in parts for part in added_token_pattern.split(segment)
            ]
        words = [
            word
            for part in parts
            for word in (
                [part] if part in self.added else _PRETOKENIZE_PATTERN.findall(part)
            )
        ]
        return pa.array(words, pa.large_string())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token IDs. Each distinct space-delimited segment is tokenized only once."""
        data, text_offsets = flatten_bytes(texts)
        segment_offsets = _segment_bounds(data, text_offsets)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        words = self._words(segments.dictionary)
        word_bytes, word_offsets = flatten_bytes(words)
        id_at_byte = self._merged(word_bytes, word_offsets)
        added_token_indices = index_in(words, pa.array(self.added, pa.large_string()))
        added_word_indices = np.flatnonzero(added_token_indices >= 0)
        id_at_byte[
            concat_ranges(
                word_offsets[added_word_indices], word_offsets[added_word_indices + 1]
            )
        ] = -1
        id_at_byte[word_offsets[added_word_indices]] = np.array(
            list(self.added.values()), np.int32
        )[added_token_indices[added_word_indices]]
        token_starts = np.flatnonzero(id_at_byte >= 0)
        distinct_segment_tokens = to_list_array(
            id_at_byte[token_starts],
            np.searchsorted(token_starts, flatten_bytes(segments.dictionary)[1]),
        )
        segment_tokens = distinct_segment_tokens.take(segments.indices)
        return to_list_array(
            segment_tokens.values,
            segment_tokens.offsets.to_numpy()[
                np.searchsorted(segment_offsets, text_offsets)
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(self.tokens)))
        data, token_offsets = flatten_bytes(self.tokens.take(flat_ids[valid_indices]))
        texts = to_binary_array(
            data,
            token_offsets[
                np.searchsorted(
                    valid_indices, sizes_to_offsets(ids.value_lengths().to_numpy())
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_numpy(False)],
            pa.string(),
        )


def _with_batch_columns(
    df: DataFrame, source: Column, schema: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    """Add the columns in `schema`, computed from a text or array column in chunks of bounded size."""
    output_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(*output_schema.names).columns
    # Temporarily rename columns by position, because `mapInArrow` does not support names containing dots.
    temp_names = list(map(str, range(len(passthrough_cols))))
    input_df = df.select(source, *columns(passthrough_cols)).toDF("source", *temp_names)

    def add_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["source"]
            sizes = (
                values.value_lengths()
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            for chunk in chunk_by_size(batch, sizes.to_numpy(), _CHUNK_SIZE):
                yield pa.record_batch(
                    [*chunk.columns[1:], *compute(chunk["source"])],
                    [*temp_names, *output_schema.names],
                )

    return input_df.mapInArrow(
        add_outputs, StructType([*input_df.schema[1:], *output_schema])
    ).toDF(*passthrough_cols, *output_schema.names)


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a `token_ids` column for each full text, without padding, truncation or inserted special tokens.

    Special tokens that appear literally in a text get their IDs. Null text is treated as empty and has no tokens.
    Rows are encoded independently, regardless of ID or length, and an empty input returns no rows. Ties between pairs
    are merged leftmost first. An existing `token_ids` column is replaced, and all other columns are preserved.
    """
    return _with_batch_columns(
        docs,
        valid_utf8_text(),
        "token_ids array<int>",
        lambda texts: [tokenizer.encode(texts)],
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a `decoded` column by applying `ByteBpe.decode` to `token_ids`. A null list decodes to an empty string."""
    return _with_batch_columns(
        df,
        or_empty(col("token_ids")),
        "decoded string",
        lambda ids: [tokenizer.decode(ids)],
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run `encode` and `decode` in a single pass, for verifying that tokenization is lossless."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return _with_batch_columns(
        docs,
        valid_utf8_text(),
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )
