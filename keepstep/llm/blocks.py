"""Block shuffles for many small records. Records sharing a key are packed into one row, one binary array per field."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from keepstep.llm.batches import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    is_run_start,
)

Fields = dict[str, np.ndarray]

# Number of records a task buffers before partitioning them into blocks. Does not affect the result.
_BUFFER_RECORDS = 2**18

# Frequent hashes can be dictionary-encoded for the shuffle. The code is the hash shifted right by this many bits.
CODE_SHIFT = 48


def block_schema(*fields: str) -> str:
    return ", ".join(["key int", *[f"`{name}` binary" for name in fields]])


def choose_num_partitions(df: DataFrame, keys: int, per_task: int) -> int:
    """Choose a partition count that fills whole task waves. Each task handles several keys to amortize startup cost."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(keys, num_cores * ceil(keys / (per_task * num_cores)))


def by_key(blocks: DataFrame, keys: int, per_task: int = 9) -> GroupedData:
    """Group blocks by key, assigning keys to partitions round-robin. `keys` is the number of consecutive keys."""
    return blocks.repartitionById(
        choose_num_partitions(blocks, keys, per_task), "key"
    ).groupBy("key")


def _approx_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort by the high bits only. Indices are packed into the low bits, as sort is much faster than argsort."""
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    order = values & ~index_mask
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    order &= index_mask
    return order.view(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending unsigned order of value, and the inverse indices."""
    values = values.view(np.uint64)
    order = _approx_argsort(values << 64 - int(values.max(initial=1)).bit_length())
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    is_first = is_run_start(sorted_values)
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_first.astype(np.int64)) - 1
    return order[np.flatnonzero(is_first)], inverse


def _hash_to_slots(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each value to a `num_bits`-bit slot. Uses all input bits, since hashes with the same key share a prefix."""
    slots = values.view(np.uint64) * GOLDEN_GAMMA
    slots >>= 64 - num_bits
    return slots.view(np.int64)


def factorize_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `distinct`, but unordered. Only the few values displaced by slot collisions are sorted."""
    num_bits = len(values).bit_length()
    indices = np.arange(len(values), dtype=np.int32)
    table = np.empty(2**num_bits, np.int32)
    slots = _hash_to_slots(values, num_bits)
    table[slots] = indices
    representatives = table.take(slots).astype(np.int64)
    displaced = np.flatnonzero(values.take(representatives) != values)
    unique_indices, inverse = distinct(values.take(displaced))
    representatives[displaced] = displaced[unique_indices][inverse]
    unique_indices = np.flatnonzero(representatives == indices)
    inverse = np.empty(len(values), np.int64)
    inverse[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, inverse.take(representatives)


def find_hashes(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Like `index_in` for a `value_set` of distinct hashes. Most resolve in one probe; collisions are rehashed."""
    if not len(value_set) or not len(hashes):
        return np.full(len(hashes), -1)
    num_bits = max(14, (3 * len(value_set)).bit_length())
    indices = np.arange(len(value_set), dtype=np.int32)
    table = np.full(2**num_bits, -1, np.int32)
    slots = _hash_to_slots(value_set, num_bits)
    table[slots] = indices
    matches = table.take(_hash_to_slots(hashes, num_bits)).astype(np.int64)
    collisions = np.flatnonzero((matches >= 0) & (value_set[matches] != hashes))
    matches[collisions] = -1
    if len(displaced := np.flatnonzero(table.take(slots) != indices)):
        matches[collisions] = np.append(displaced, -1)[
            find_hashes(mix64(hashes[collisions]), mix64(value_set[displaced]))
        ]
    return matches


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def pack_blocks(keys: np.ndarray, fields: Fields) -> pa.Table:
    """Pack each run of equal keys into one block."""
    starts = np.flatnonzero(is_run_start(keys))
    columns = {
        name: _split_to_binary(values, np.append(starts, len(keys)))
        for name, values in fields.items()
    }
    return pa.table({"key": keys[starts].astype(np.int32), **columns})


def partition_into_blocks(keys: np.ndarray, fields: Fields) -> pa.Table:
    """Build one block per non-negative key. Records are clustered by the first field, a hash, to aid compression."""
    key_bits = int(keys.max(initial=1)).bit_length()
    order = _approx_argsort(
        keys.astype(np.uint64) << 64 - key_bits
        | next(iter(fields.values())) >> key_bits
    )
    return pack_blocks(
        keys.take(order), {name: values.take(order) for name, values in fields.items()}
    )


def partition_stream_into_blocks(
    chunks: Iterable[tuple[np.ndarray, Fields]],
) -> Iterator[pa.RecordBatch]:
    """Apply `partition_into_blocks` to a stream of (keys, fields) chunks, buffering them to produce larger blocks."""
    buffer = []

    def flush() -> list[pa.RecordBatch]:
        keys = np.concatenate([keys for keys, _ in buffer])
        fields = {
            name: np.concatenate([fields[name] for _, fields in buffer])
            for name in buffer[0][1]
        }
        buffer.clear()
        return partition_into_blocks(keys, fields).to_batches()

    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(keys) for keys, _ in buffer) >= _BUFFER_RECORDS:
            yield from flush()
    if buffer:
        yield from flush()


def _field_bytes(blocks: pa.Table, field: str) -> tuple[np.ndarray, np.ndarray]:
    column = blocks[field].drop_null()
    return flatten_bytes(
        column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    )


def unpack_field(blocks: pa.Table, field: str, dtype: type = np.uint64) -> np.ndarray:
    """Unpack one field from all blocks into a flat array."""
    return _field_bytes(blocks, field)[0].view(dtype)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def block_sizes(blocks: pa.Table, field: str, dtype: type = np.uint64) -> np.ndarray:
    """Return the record count of each block, derived from the byte length of `field`."""
    return (
        pc.binary_length(blocks[field]).drop_null().to_numpy()
        // np.dtype(dtype).itemsize
    )


def unpack_counts(blocks: pa.Table, field: str, sizes: np.ndarray) -> np.ndarray:
    """Unpack counts produced by `downcast_counts`, inferring each block's integer width from `sizes`."""
    data, offsets = _field_bytes(blocks, field)
    widths = np.diff(offsets) // sizes
    counts = np.empty(sizes.sum(), np.int64)
    if len(unique_widths := np.unique(widths)) == 1:
        return data.view(f"u{unique_widths[0]}").astype(np.int64)
    for width in unique_widths:
        counts[np.repeat(widths == width, sizes)] = data[
            np.repeat(widths == width, np.diff(offsets))
        ].view(f"u{width}")
    return counts


def build_code_table(frequent_hashes: np.ndarray) -> np.ndarray:
    """Build the code-to-hash lookup table. Code 0 is reserved for unencoded hashes, so its entry never matches."""
    code_table = np.zeros(2 ** (64 - CODE_SHIFT), np.uint64)
    code_table[frequent_hashes >> CODE_SHIFT] = frequent_hashes
    code_table[0] = ~np.uint64(0)
    return code_table


def dictionary_encode_blocks(
    blocks: pa.Table, fields: Iterable[str], code_table: np.ndarray
) -> pa.Table:
    """Dictionary-encode the given hash fields. Hashes without a code are stored in full in `rare_<field>`."""
    for name in fields:
        hashes = unpack_field(blocks, name)
        offsets = sizes_to_offsets(block_sizes(blocks, name))
        slots = (hashes >> CODE_SHIFT).view(np.int64)
        codes = slots.astype(np.uint16)
        rare_indices = np.flatnonzero(code_table.take(slots) != hashes)
        codes[rare_indices] = 0
        blocks = blocks.set_column(
            blocks.schema.get_field_index(name), name, _split_to_binary(codes, offsets)
        )
        blocks = blocks.append_column(
            f"rare_{name}",
            _split_to_binary(
                hashes.take(rare_indices), rare_indices.searchsorted(offsets)
            ),
        )
    return blocks


def decoded(blocks: pa.Table, field: str, code_table: np.ndarray) -> np.ndarray:
    """Unpack and decode a field encoded by `dictionary_encode_blocks`."""
    codes = unpack_field(blocks, field, np.uint16)
    hashes = code_table.take(codes)
    hashes[np.flatnonzero(codes == 0)] = unpack_field(blocks, f"rare_{field}")
    return hashes


def compress_fields(fields: Fields) -> bytes:
    """Serialize arrays of arbitrary lengths into one compressed binary value for storage on disk."""
    batch = pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in fields.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def expanded(value: bytes) -> Fields:
    batch = pa.ipc.open_stream(
        value, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
