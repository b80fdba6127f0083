"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random bipolar vector. A trigram vector is the elementwise product
(binding) of its letter vectors, each rotated by its position. A document vector is the sum
(bundling) of its distinct trigram vectors, and a language prototype is the sum of its document
vectors. Unrelated vectors are nearly orthogonal, so cosine similarity measures the trigram overlap
between two profiles in any alphabet.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.llm.batches import (
    Columns,
    group_start_mask,
    flatten_list_column,
    lists,
    map_texts,
    splitmix64,
    offsets,
)
from swayline.llm.text import valid_utf8_text

DIMENSIONS = 4096
UNDETERMINED = "und"
# Prototypes are serialized with each task, at 16 KB per language.
MAX_LANGUAGES = 2000

_SLICE_BYTES = 2 * 1024 * 1024
# Maximum number of bit vectors that can be summed without overflowing uint8.
_BUNDLE = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and their L2-normalized prototype vectors."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, returning doc_id, lang_pred and score.

        The score is the cosine similarity to the predicted language, clipped to [0, 1]. Predictions
        depend only on the text, so ids may be null or duplicated. The result is `und` with score 0
        if the text is null or has no letters, or if the model has no languages. Ties go to the
        first language in sort order.
        """
        schema = "doc_id long, lang_pred string, score double"
        return map_texts(
            docs.select("doc_id", valid_utf8_text()),
            self._nearest,
            schema,
            _SLICE_BYTES,
        )

    def _nearest(self, docs: pa.RecordBatch) -> Columns:
        trigrams = _Trigrams(docs["text"])
        predictions = [UNDETERMINED] * len(docs)
        scores = np.zeros(len(docs))
        for row, codes in enumerate(trigrams.by_text):
            if len(codes) and self.languages:
                profile = trigrams.bundle(codes)
                similarities = self.prototypes @ profile / np.linalg.norm(profile)
                predictions[row], scores[row] = (
                    self.languages[similarities.argmax()],
                    similarities.max(),
                )
        return {
            "doc_id": docs["doc_id"],
            "lang_pred": predictions,
            "score": scores.clip(0, 1),
        }


def learn_languages(docs: DataFrame) -> LanguageProfiles:
    """Train one prototype per `lang` by summing the vectors of each row's `text`.

    Duplicate rows count each time. Rows with a null language or no letters are ignored. The sums
    are integers, so the result does not depend on partitioning.
    """
    labelled = docs.filter(F.isnotnull("lang")).select("lang", valid_utf8_text())
    partial_sums = map_texts(
        labelled, _bundle_by_language, "lang string, sums array<long>", _SLICE_BYTES
    )
    dimension_sums = (
        partial_sums.select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("pos", "total"))).total
    vectors = (
        dimension_sums.toDF("lang", "pos", "total")
        .groupBy("lang")
        .agg(ordered_sums.alias("sums"))
    )
    vector_table = vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(vector_table) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    sums = (
        flatten_list_column(vector_table["sums"])
        .reshape(-1, DIMENSIONS)
        .astype(np.float64)
    )
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return LanguageProfiles(
        vector_table["lang"].to_pylist(), prototypes.astype(np.float32)
    )


def _bundle_by_language(docs: pa.RecordBatch) -> Columns:
    """Sum a batch's document vectors by language.

    Bundling is linear, so each trigram vector is computed once per language and weighted by its
    document frequency.
    """
    trigrams = _Trigrams(docs["text"])
    codes_by_language = {}
    for language, codes in zip(docs["lang"].to_pylist(), trigrams.by_text):
        if len(codes):
            codes_by_language.setdefault(language, []).append(codes)
    sums = np.zeros((len(codes_by_language), DIMENSIONS), np.int64)
    for total, doc_codes in zip(sums, codes_by_language.values()):
        codes, counts = np.unique(np.concatenate(doc_codes), return_counts=True)
        for chunk, bits in trigrams.vectors(codes):
            total += 2 * (counts[chunk].astype(np.float32) @ bits).astype(np.int64)
        total -= counts.sum()
    return {
        "lang": list(codes_by_language),
        "sums": lists(sums.ravel(), [DIMENSIONS] * len(sums)),
    }


class _Trigrams:
    """Distinct trigrams of each lowercased text, with runs of non-letters collapsed to one space.

    Each trigram is encoded as a three-digit number whose base is the batch's alphabet size.
    """

    def __init__(self, texts: pa.Array):
        padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [unicodedata.category(chr(cp))[0] for cp in unique_code_points]
        )
        letters = unique_code_points[categories == "L"]
        alphabet = np.concatenate(
            [[ord(" ")], unique_code_points[categories == "M"], letters]
        )
        char_to_id = np.zeros(unique_code_points[-1] + 1, np.int64)
        char_to_id[alphabet] = np.arange(len(alphabet))

        self.base = len(alphabet)
        self.by_text = [
            self._distinct(
                char_to_id[code_points[start:stop]],
                first_letter=self.base - len(letters),
            )
            for start, stop in pairwise(offsets([len(text) for text in padded]))
        ]
        width = DIMENSIONS // 64
        random_bits = splitmix64(alphabet[:, None] * width + np.arange(width)).view(
            np.uint8
        )
        self.rotated = [np.roll(random_bits, pos, axis=1) for pos in range(3)]

    def vectors(self, codes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield trigram vectors in chunks. Signs are stored as bits, so multiplication is XOR."""
        char_ids = np.unravel_index(codes, (self.base,) * 3)
        for start in range(0, len(codes), _BUNDLE):
            chunk = slice(start, start + _BUNDLE)
            first, second, third = (
                self.rotated[i][char_ids[i][chunk]] for i in range(3)
            )
            yield chunk, np.unpackbits(first ^ second ^ third, axis=1)

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        bit_counts = np.zeros(DIMENSIONS, np.float32)
        for _, bits in self.vectors(codes):
            bit_counts += bits.sum(axis=0, dtype=np.uint8)
        return 2 * bit_counts - len(codes)

    def _distinct(self, char_ids: np.ndarray, first_letter: int) -> np.ndarray:
        if char_ids.max() < first_letter:
            return char_ids[:0]
        char_ids = char_ids[(char_ids > 0) | group_start_mask(char_ids)]
        codes = np.sort(
            (char_ids[:-2] * self.base + char_ids[1:-1]) * self.base + char_ids[2:]
        )
        return codes[group_start_mask(codes)]
