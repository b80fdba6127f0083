"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. A label model estimates each function's
accuracy from the vote pattern counts over the whole corpus. Its posteriors are the soft labels for
a logistic regression on hashed features, which also captures signals the labelling functions miss.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.llm.batches import (
    Columns,
    EncodedWords,
    group_start_mask,
    flatten_list_column,
    hash_strings,
    lists,
    map_texts,
    splitmix64,
)
from swayline.llm.text import valid_utf8_text
from swayline.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)

NUM_FEATURES = 2**18
TRAINING_WORDS = 2_000_000

_SLICE_BYTES = 2 * 1024 * 1024
_TRAINING_STEPS = 200
_L2_PENALTY = 1e-5
# Word shapes collapse each run of uppercase letters to A, other letters to a, and digits to 9.
_SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "9",
}
_PLAIN_SHAPE_PATTERN = r"""^["'(]?[Aa9]+([-'’.,][Aa9]+)*["')]?[.,;:!?]?["')]?$"""
_SENTENCE_END_PATTERN = r"""[Aa9)][.!?。]["')]?$"""


class _TextBatch:
    """Tokenized texts, with each word's shape and distance (`gap`) to its previous occurrence."""

    def __init__(self, texts: pa.Array):
        self.words = words = EncodedWords(texts)
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        shapes = _compute_word_shapes(words.vocabulary).dictionary_encode()
        self.shapes = shapes.dictionary
        self.shape = shapes.indices.to_numpy()[words.codes]

        sorted_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        positions = sorted_keys & 0xFFFFFFFF
        is_first = group_start_mask(sorted_keys >> 32, self.text[positions])
        self.gap = np.zeros(len(positions), np.int64)
        self.gap[positions] = np.where(is_first, 0, np.diff(positions, prepend=0))

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        counts = self.words.counts
        return np.bincount(self.text, word_values, len(counts)) / np.maximum(counts, 1)

    def share(self, shape_pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(self.shapes, shape_pattern).to_numpy(
            zero_copy_only=False
        )
        return self.mean(is_match[self.shape])

    def word_length(self) -> np.ndarray:
        return self.mean(
            pc.utf8_length(self.words.vocabulary).to_numpy()[self.words.codes]
        )

    def echoes(self) -> np.ndarray:
        """Return the fraction of words that repeat at the same distance as the preceding word."""
        return self.mean((self.gap > 0) & ~group_start_mask(self.gap))

    def votes(self) -> np.ndarray:
        return np.stack(
            [labeller.vote(self) for labeller in LABELLING_FUNCTIONS], axis=1
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse hashed features as (text index, feature index, value) arrays.

        Each value is the square root of the relative frequency of a word, shape or gap bucket.
        """
        hashes = (
            hash_strings(pc.utf8_lower(self.words.vocabulary))[self.words.codes],
            hash_strings(self.shapes, seed=1)[self.shape],
            splitmix64(np.arange(64))[np.frexp(self.gap)[1]],
        )
        flat_indices = [
            self.text * NUM_FEATURES + (group_hashes % NUM_FEATURES).astype(np.int64)
            for group_hashes in hashes
        ]
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_idx, feature_idx = np.divmod(unique_indices, NUM_FEATURES)
        return text_idx, feature_idx, np.sqrt(counts / self.words.counts[text_idx])


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD if a text's metric is within `usual`, BAD if outside `tolerated`, else ABSTAIN."""

    name: str
    measure: Callable[[_TextBatch], np.ndarray]
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self, texts: _TextBatch) -> np.ndarray:
        metric = self.measure(texts)
        in_range = [
            (low <= metric) & (metric <= high)
            for low, high in (self.usual, self.tolerated)
        ]
        return np.select(in_range, [GOOD, ABSTAIN], BAD)


LABELLING_FUNCTIONS = (
    LabellingFunction("length", lambda texts: texts.words.counts, (50, inf), (10, inf)),
    LabellingFunction("word_length", _TextBatch.word_length, (3, 8), (2, 12)),
    LabellingFunction(
        "plain_words",
        lambda texts: texts.share(_PLAIN_SHAPE_PATTERN),
        (0.85, 1),
        (0.7, 1),
    ),
    LabellingFunction(
        "small_letters", lambda texts: texts.share(r"^a[.,]?$"), (0.6, 1), (0.4, 1)
    ),
    LabellingFunction(
        "symbols", lambda texts: texts.share(r"[#*$%&|<>]"), (0, 0.02), (0, 0.1)
    ),
    LabellingFunction(
        "shouting", lambda texts: texts.share(r"^[^a]*A[^a]*$"), (0, 0.1), (0, 0.3)
    ),
    LabellingFunction(
        "sentences",
        lambda texts: texts.share(_SENTENCE_END_PATTERN),
        (0.03, 0.3),
        (0.01, 0.6),
    ),
    LabellingFunction(
        "variety", lambda texts: texts.mean(texts.gap == 0), (0.3, 1), (0.15, 1)
    ),
    LabellingFunction(
        "stutter",
        lambda texts: texts.mean(np.isin(texts.gap, (1, 2))),
        (0, 0.1),
        (0, 0.25),
    ),
    LabellingFunction("echoes", _TextBatch.echoes, (0, 0.15), (0, 0.4)),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and logistic regression `weights`, with the bias as the last element."""

    label_model: LabelModel
    weights: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labelling function, keyed by name."""
        names = (labeller.name for labeller in LABELLING_FUNCTIONS)
        return dict(zip(names, self.label_model.accuracies.tolist()))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return doc_id, score (the probability that the text is good) and kept for each row.

        Scores depend only on the text, so ids may be null or duplicated. A null or blank text
        scores 0. Rows scoring at or above the threshold are kept.
        """
        texts = docs.select("doc_id", valid_utf8_text())
        scores = map_texts(
            texts, self._score, "doc_id long, score double", _SLICE_BYTES
        )
        return scores.withColumn("kept", F.col("score") >= threshold)

    def _score(self, docs: pa.RecordBatch) -> Columns:
        texts = _TextBatch(docs["text"])
        scores = _predict(self.weights, *texts.features(), len(docs))
        return {"doc_id": docs["doc_id"], "score": scores * (texts.words.counts > 0)}


def train_quality_classifier(
    docs: DataFrame, training_words: int = TRAINING_WORDS
) -> QualityClassifier:
    """Fit the label model on all non-blank rows and the logistic regression on a bounded sample.

    Whole, distinct texts are sampled by hash at a rate that yields `training_words` words on
    average. Only this sample and the vote pattern counts are collected to the driver.
    If the training data has no words, the model predicts 0.5 for every text.
    """
    texts = docs.select(valid_utf8_text())
    votes = map_texts(
        texts,
        _apply_labelling_functions,
        "votes array<byte>, n_words long",
        _SLICE_BYTES,
    )
    agg_exprs = F.count("*").alias("n"), F.sum("n_words").alias("n_words")
    pattern_counts = (
        votes.filter("n_words > 0").groupBy("votes").agg(*agg_exprs).toArrow()
    )
    patterns = flatten_list_column(pattern_counts["votes"]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = fit_label_model(patterns, pattern_counts["n"].to_numpy())

    sample_rate = training_words / max(pattern_counts["n_words"].to_numpy().sum(), 1)
    sample = texts.filter(
        F.shiftrightunsigned(F.xxhash64("text"), 1) < float(sample_rate * 2**63)
    )
    schema = "label double, features array<int>, values array<float>"
    examples = map_texts(
        sample.distinct(), partial(_build_training_examples, model=label_model), schema
    )
    return QualityClassifier(
        label_model, _fit(examples.filter("size(features) > 0").toArrow())
    )


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    needs_regex = pc.invert(pc.and_(pc.utf8_is_alpha(words), pc.utf8_is_lower(words)))
    shapes = words.filter(needs_regex)
    for pattern, replacement in _SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return pc.replace_with_mask(
        pa.repeat(pa.scalar("a", words.type), len(words)), needs_regex, shapes
    )


def _apply_labelling_functions(docs: pa.RecordBatch) -> Columns:
    texts = _TextBatch(docs["text"])
    votes = lists(texts.votes().ravel(), [len(LABELLING_FUNCTIONS)] * len(docs))
    return {"votes": votes, "n_words": texts.words.counts}


def _build_training_examples(docs: pa.RecordBatch, model: LabelModel) -> Columns:
    texts = _TextBatch(docs["text"])
    text_idx, feature_idx, values = texts.features()
    feature_counts = np.bincount(text_idx, minlength=len(docs))
    soft_labels = model.posterior(texts.votes())
    return {
        "label": soft_labels,
        "features": lists(feature_idx, feature_counts),
        "values": lists(values, feature_counts),
    }


def _predict(
    weights: np.ndarray,
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    return sigmoid(
        np.bincount(text_idx, weights[feature_idx] * values, n_texts) + weights[-1]
    )


def _fit(examples: pa.Table) -> np.ndarray:
    """Minimise cross-entropy against the soft labels using Nesterov's accelerated gradient.

    The three feature groups and the bias each have unit norm, so a step size of 1 is safe.
    """
    labels = examples["label"].to_numpy()
    n_examples = len(examples)
    text_idx = np.repeat(
        np.arange(n_examples), pc.list_value_length(examples["features"]).to_numpy()
    )
    feature_idx = flatten_list_column(examples["features"]).astype(np.int64)
    values = flatten_list_column(examples["values"])
    weights = lookahead = np.zeros(NUM_FEATURES + 1)
    for step in range(_TRAINING_STEPS):
        errors = (
            _predict(lookahead, text_idx, feature_idx, values, n_examples) - labels
        ) / max(n_examples, 1)
        gradient = np.append(
            np.bincount(feature_idx, errors[text_idx] * values, NUM_FEATURES),
            errors.sum(),
        )
        prev_weights = weights
        weights = lookahead - gradient - _L2_PENALTY * lookahead
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights.astype(np.float32)
