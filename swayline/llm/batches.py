"""Vectorised helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]

SLICE_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `kernel` to each Arrow batch and cast the columns it yields to `schema`."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in kernel(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to row-aligned slices of at most `slice_bytes` of `text`, plus one row."""

    def map_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*np.flatnonzero(group_start_mask(ends // slice_bytes)), len(batch)]
        ):
            yield kernel(batch.slice(start, stop - start))

    return map_batches(docs, map_slices, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixing function."""
    mixed = np.asarray(values).astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets(counts)[group_ids]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    group_ids, positions = expand_group_indices(counts)
    return starts[group_ids] + positions


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded as `codes` into a `vocabulary`."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts: np.ndarray = np.diff(self.bounds)

    def run_hashes(
        self,
        text_idx: np.ndarray,
        start: np.ndarray,
        length: np.ndarray | int,
        seed: int = 0,
    ) -> np.ndarray:
        """Compute polynomial rolling hashes of word n-grams in O(1) each, using prefix sums."""
        base = int(splitmix64(np.array([seed]))[0]) | 5
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            hash_strings(self.vocabulary, seed)[self.codes] * powers,
            out=prefix_sums[1:],
        )
        offset = self.bounds[text_idx] + start
        return splitmix64(
            (prefix_sums[offset + length] - prefix_sums[offset])
            * inverse_powers[offset]
        )
