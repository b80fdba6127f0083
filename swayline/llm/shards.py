"""Sharded hash tables that store packed arrays of keys, as one row per key would be too many rows.

Hashes and floats use fixed-width encoding. Counts are mostly small, so they are varint-encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swayline.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    group_start_mask,
    lists,
    offsets,
)

PackedArray = pa.Array | pa.ChunkedArray


def pack(values: np.ndarray, sizes: Sequence[int], hash_bytes: int = 8) -> pa.Array:
    """Pack consecutive groups of the given `sizes` into one binary value each.

    Unsigned values are treated as hashes.
    """
    if values.dtype.kind == "i":
        data, byte_offsets = _encode_varints(values, offsets(sizes))
    elif values.dtype.kind == "f":
        data = values.astype("<f4")
        byte_offsets = 4 * offsets(sizes)
    else:
        hashes = np.ascontiguousarray(values, "<u8")
        data = np.ascontiguousarray(
            np.ndarray(len(hashes), f"V{hash_bytes}", hashes, strides=8)
        )
        byte_offsets = hash_bytes * offsets(sizes)
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_hashes(column: PackedArray, hash_bytes: int = 8) -> np.ndarray:
    data = _concat_bytes(column)
    strided_view = np.ndarray(
        len(data) // hash_bytes, "<u8", data + bytes(8), strides=hash_bytes
    )
    return strided_view & (256**hash_bytes - 1)


def unpack_floats(column: PackedArray) -> np.ndarray:
    return np.frombuffer(_concat_bytes(column), "<f4").astype(np.float64)


def counts_in(column: PackedArray) -> np.ndarray:
    data = np.frombuffer(_concat_bytes(column), np.uint8)
    has_continuation = data >= 128
    values = data[~has_continuation].astype(np.int64)
    continuation_pos = np.flatnonzero(has_continuation)
    penultimate_idx = np.flatnonzero(~has_continuation[continuation_pos + 1])
    byte_pos = continuation_pos[penultimate_idx]
    multibyte_idx = byte_pos - penultimate_idx
    while len(multibyte_idx):
        values[multibyte_idx] = values[multibyte_idx] << 7 | data[byte_pos] & 127
        pending = np.flatnonzero(has_continuation[byte_pos - 1])
        multibyte_idx = multibyte_idx[pending]
        byte_pos = byte_pos[pending] - 1
    return values


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    NumPy radix-sorts 16-bit integers in linear time. Two such passes over the leading bits leave
    the hashes nearly sorted, which makes the final exact sort very cheap.
    """
    prefixes = hashes - hashes.min(initial=2**64 - 1)
    prefixes >>= max(int(prefixes.max(initial=0)).bit_length() - 32, 0)
    order = np.argsort(prefixes.astype(np.uint16), kind="stable")
    order = order.take(
        np.argsort((prefixes >> 16).astype(np.uint16).take(order), kind="stable")
    )
    presorted = hashes.take(order)
    final_order = np.argsort(presorted, kind="stable")
    return presorted.take(final_order), order.take(final_order)


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash."""
    sorted_hashes, order = sort_hashes(hashes)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(group_start_mask(sorted_hashes)) - 1
    return ranks


def find_hash_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query hash in the ascending `keys`, or -1 if it is missing.

    Hashes are uniformly distributed, so a linear probe that starts at the bucket given by their
    leading bits takes only a step or two.
    """
    if not len(keys):
        return np.full(len(queries), -1)
    shift = max(int(keys[-1] - keys[0]).bit_length() - len(keys).bit_length(), 0)
    bucket_starts = offsets(
        np.bincount(((keys - keys[0]) >> shift).view(np.int64))
    ).astype(np.int32)
    clipped = np.clip(queries, keys[0], keys[-1])
    indices = bucket_starts.take(((clipped - keys[0]) >> shift).view(np.int64)).astype(
        np.int64
    )
    candidates = keys.take(indices)
    pending = np.flatnonzero(candidates < clipped)
    while len(pending):
        indices[pending] = next_indices = indices[pending] + 1
        candidates[pending] = next_keys = keys.take(next_indices)
        pending = pending[next_keys < clipped[pending]]
    return np.where(candidates == queries, indices, -1)


def pack_row(**values: object) -> Columns:
    """Build the columns of a single row. NumPy arrays are packed, and Arrow arrays become lists."""

    def to_column(value: object) -> object:
        if isinstance(value, np.ndarray):
            return pack(value, [len(value)])
        return lists(value, [len(value)]) if isinstance(value, pa.Array) else [value]

    return {name: to_column(value) for name, value in values.items()}


@dataclass(frozen=True)
class Sharding:
    """Range-partitions the 64-bit hash space into `count` shards.

    A hash's high bits determine its shard, and only its low `key_bytes` bytes are stored. Shard
    size doesn't grow with the data, so neither does the collision probability per key.
    """

    count: int
    key_bytes: int = 8

    def spans(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shard ids of the ascending `hashes`, and the hash count per shard."""
        shards = ((hashes >> 32) * self.count >> 32).view(np.int64)
        starts = np.flatnonzero(group_start_mask(shards))
        return shards[starts], np.diff(starts, append=len(hashes))

    def scatter(self, block: int, hashes: np.ndarray, **values: np.ndarray) -> Columns:
        """Split a block's ascending `hashes` into one row per shard: block, shard, keys, values."""
        shards, sizes = self.spans(hashes)
        return {
            "block": np.full(len(shards), block),
            "shard": shards,
            "keys": pack(hashes, sizes, self.key_bytes),
            **{name: pack(column, sizes) for name, column in values.items()},
        }

    def find(
        self, request_rows: pa.Table, shard_rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each requested key's index in the shard (-1 if missing) and each request's size."""
        queries, keys = (
            unpack_hashes(side["keys"], self.key_bytes)
            for side in (request_rows, shard_rows)
        )
        sizes = pc.binary_length(request_rows["keys"]).to_numpy() // self.key_bytes
        return find_hash_indices(keys, queries), sizes

    def lookup(
        self,
        table: DataFrame,
        requests: DataFrame,
        unpack: Callable[[PackedArray], np.ndarray] = counts_in,
    ) -> DataFrame:
        """Look up scattered requests in a table with shard, sorted keys and value columns.

        Returns block, shard and the values in request order. Missing keys get zeros.
        """
        value_schema = table.drop("shard", "keys").schema

        def lookup_shard(request_rows: pa.Table, shard_rows: pa.Table) -> Columns:
            indices, sizes = self.find(request_rows, shard_rows)
            packed = {
                n: pack(np.append(unpack(shard_rows[n]), 0)[indices], sizes)
                for n in value_schema.names
            }
            return {
                "block": request_rows["block"],
                "shard": request_rows["shard"],
                **packed,
            }

        return meet(
            requests,
            table,
            "shard",
            lookup_shard,
            f"block long, shard long, {value_schema.toDDL()}",
        )


def meet(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    order: str = "shard",
) -> DataFrame:
    """Cogroup both sides by `key` and apply `kernel` to each group that has rows on the left.

    The right side is sorted by `order`. Sorting by shard aligns a block's lookup results with the
    hashes it scattered.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group):
            return arrow_schema.empty_table()
        return pa.table(kernel(left_group, right_group.sort_by(order)), arrow_schema)

    return (
        left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply_kernel, schema)
    )


def _concat_bytes(column: PackedArray) -> bytes:
    return b"".join(column.drop_null().to_numpy(zero_copy_only=False))


def _encode_varints(
    values: np.ndarray, value_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint-encoded values, and `value_offsets` converted to byte offsets.

    Each byte holds seven bits, least significant first. The continuation bit is set on all but the
    last byte of a value.
    """
    multibyte_idx = np.flatnonzero(values >= 128)
    remaining = values[multibyte_idx]
    cum_extra_bytes = offsets(
        np.searchsorted(128 ** np.arange(1, 9), remaining, side="right")
    )
    data = np.empty(len(values) + cum_extra_bytes[-1], np.uint8)
    is_single_byte = np.ones(len(data), bool)
    byte_pos = multibyte_idx + cum_extra_bytes[:-1]
    while len(remaining):
        has_continuation = remaining >= 128
        data[byte_pos], is_single_byte[byte_pos] = (
            remaining & 127 | has_continuation << 7,
            False,
        )
        pending = np.flatnonzero(has_continuation)
        remaining = remaining[pending] >> 7
        byte_pos = byte_pos[pending] + 1
    data[is_single_byte] = values.astype(np.uint8)[values < 128]
    return (
        data,
        value_offsets + cum_extra_bytes[np.searchsorted(multibyte_idx, value_offsets)],
    )
