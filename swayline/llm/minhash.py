"""MinHash signatures of word shingles, and an inverted-index join over a bounded document tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from swayline.llm.batches import (
    Columns,
    EncodedWords,
    group_start_mask,
    expand_group_indices,
    flatten_list_column,
    lists,
    splitmix64,
    offsets,
    concat_ranges,
)

_SKIP_STRIDE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles
    is at least `threshold`. The false negative probability is at most `miss_rate` for a pair
    exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.min_collisions < 1:
            raise ValueError("this threshold and miss rate need more coordinates")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def min_collisions(self) -> int:
        """The number of matching coordinates a candidate pair needs (a lower binomial quantile)."""
        n, p = self.coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    @property
    def prefix_length(self) -> int:
        """The size of any coordinate subset guaranteed to hold a collision for a candidate pair."""
        return self.coordinates - self.min_collisions + 1


def sketch(docs: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Compute each row's shingle hashes, a 128-bit digest of that set, and its MinHash signature.

    Rows without shingles get an empty signature.
    """
    shingles, sizes = _shingle_sets(docs["text"], similarity.shingle_words)
    bounds = offsets(sizes)
    num_coordinates = similarity.coordinates
    nonempty_rows = np.flatnonzero(sizes)
    signatures = np.zeros((len(nonempty_rows), num_coordinates), np.uint64)
    for coordinate, multiplier in enumerate(splitmix64(np.arange(num_coordinates)) | 1):
        signatures[:, coordinate] = np.minimum.reduceat(
            shingles * multiplier, bounds[nonempty_rows]
        )
    return {
        "row_key": docs["row_key"],
        "n_shingles": sizes,
        "set_key": [
            xxhash.xxh128_digest(shingles[a:b].tobytes()) for a, b in pairwise(bounds)
        ],
        "signature": lists(
            signatures.ravel().view(np.int64), (sizes > 0) * num_coordinates
        ),
        "shingles": lists(shingles.view(np.int64), sizes),
    }


def link_tile(
    tile: pa.Table, similarity: SimilarityConfig, min_collisions: int
) -> np.ndarray:
    """Return, for each row of a tile, the lowest row index in its connected component.

    Each row merges the posting lists of its prefix to find candidates among the earlier rows. Its
    remaining, longer lists are never scanned, only probed for those candidates. Pairs that are
    already connected or have the same non-zero `side` are skipped.
    """
    signatures = flatten_list_column(tile["signature"]).reshape(len(tile), -1)
    postings = _InvertedIndex(signatures)
    shingle_sets = _ShingleSets(tile["shingles"], similarity.ratio)
    sides = tile["side"].to_numpy()
    roots = np.arange(len(tile))
    for row, prefix in enumerate(tile["prefix"].to_numpy()):
        collisions = postings.merge(row, prefix)
        is_eligible = (roots[:row] != roots[row]) & (sides[:row] * sides[row] <= 0)
        candidates = np.flatnonzero((collisions > 0) & is_eligible)
        remaining = np.delete(np.arange(similarity.coordinates), prefix)
        while len(remaining) and len(candidates):
            probed = remaining[:_SKIP_STRIDE]
            remaining = remaining[_SKIP_STRIDE:]
            collisions[candidates] += (
                signatures[candidates][:, probed] == signatures[row, probed]
            ).sum(1)
            candidates = candidates[
                collisions[candidates] + len(remaining) >= min_collisions
            ]
        candidates = candidates[np.argsort(-collisions[candidates])]
        # Verify the best candidate first: its component usually contains most of the others.
        for batch in (candidates[:1], candidates[1:]):
            matches = shingle_sets.similar(row, batch[roots[batch] != roots[row]])
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = EncodedWords(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, word_offsets = expand_group_indices(counts)
    hashes = words.run_hashes(
        text_indices,
        word_offsets,
        np.minimum(words.counts, shingle_words)[text_indices],
    )
    for start, end in pairwise(offsets(counts)):
        hashes[start:end].sort()
    distinct_mask = group_start_mask(text_indices, hashes)
    return hashes[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(counts)
    )


class _InvertedIndex:
    """Posting lists of a tile's rows, keyed by signature coordinate and value."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures.T, axis=1, kind="stable")
        values = np.take_along_axis(signatures.T, order, axis=1).ravel()
        entries = np.arange(signatures.size)
        coordinates = entries // len(signatures)
        self.rows = order.ravel()
        self.list_start = np.maximum.accumulate(
            entries * group_start_mask(coordinates, values)
        )
        self.entry = np.empty(signatures.shape, np.int64)
        self.entry[self.rows, coordinates] = entries

    def merge(self, row: int, coordinates: np.ndarray) -> np.ndarray:
        """Count the collisions between `row` and each earlier row on the given coordinates."""
        row_entries = self.entry[row, coordinates]
        starts = self.list_start[row_entries]
        return np.bincount(
            self.rows[concat_ranges(starts, row_entries - starts)], minlength=row
        )


class _ShingleSets:
    """A tile's full shingle sets, used to verify Jaccard similarity in exact integer arithmetic."""

    def __init__(self, shingles: pa.ChunkedArray, threshold: Fraction):
        encoded = pc.list_flatten(shingles).combine_chunks().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        self.bounds = offsets(self.sizes)
        self.last_held_by = np.full(len(encoded.dictionary), -1)
        self.threshold = threshold

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self.last_held_by[self.codes[self.bounds[row] : self.bounds[row + 1]]] = row
        sizes = self.sizes[candidates]
        is_shared = (
            self.last_held_by[self.codes[concat_ranges(self.bounds[candidates], sizes)]]
            == row
        )
        intersection = np.add.reduceat(is_shared, offsets(sizes)[:-1], dtype=np.int64)
        union = self.sizes[row] + sizes - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]
