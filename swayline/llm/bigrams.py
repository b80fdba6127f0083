"""Tokenized text blocks and sharded unigram and bigram counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swayline.llm.batches import (
    Columns,
    EncodedWords,
    ddl_to_arrow_schema,
    group_start_mask,
    hash_strings,
    map_texts,
    splitmix64,
    offsets,
)
from swayline.llm.shards import (
    Sharding,
    counts_in,
    unpack_hashes,
    pack_row,
    pack,
    dense_rank_hashes,
    sort_hashes,
)
from swayline.llm.tables import checkpoint_table

TOKENS_SCHEMA = "vocabulary binary, codes binary, lengths binary"
# With a million bigrams per shard, about one lookup in 300 million hits a hash collision.
PAIR_KEY_BYTES = 6

_PARTIAL_COUNTS_SCHEMA = "shard int, keys binary, word_counts binary, contexts binary, words binary, counts binary"
_SHARD_COUNTS_SCHEMA = (
    "shard long, word_keys binary, counts binary, n_words long, n_tokens long, pair_keys binary,"
    " repeated binary, customers binary, vocabulary binary, contexts binary, dishes binary,"
    " word_shards binary, sizes binary"
)


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, stored as `codes` into a `vocabulary` of word hashes, with their `lengths`.

    Each text ends with an empty-string token, which is also the context of each text's first word.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = EncodedWords(pc.ascii_lower(texts))
        vocabulary = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([""]))
        )
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        return cls(vocabulary, codes, words.counts + 1)

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Tokens:
        lengths = counts_in(row["lengths"])
        planes = pa.decompress(row["codes"][0].as_buffer(), 4 * lengths.sum(), "zstd")
        codes = (
            np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), 1)
            .view(np.int32)
            .ravel()
        )
        return cls(unpack_hashes(row["vocabulary"]), codes, lengths)

    def as_row(self) -> Columns:
        """Serialize to one row, compressing the codes by byte plane to under half their size."""
        planes = self.codes.view(np.uint8).reshape(-1, 4).T.ravel()
        codes = pa.compress(planes, "zstd", asbytes=True)
        return pack_row(vocabulary=self.vocabulary, codes=codes, lengths=self.lengths)

    @property
    def contexts(self) -> np.ndarray:
        return np.roll(self.codes, 1)

    def pair_hashes(self) -> np.ndarray:
        return splitmix64(self.vocabulary).take(self.contexts) + self.vocabulary.take(
            self.codes
        )


def count_unigrams_and_bigrams(
    texts: DataFrame, num_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Count unigrams and bigrams in a single pass, returning two tables with one row per shard.

    The unigram table has the sorted word `keys`, their `counts`, `n_words` and `n_tokens`.

    The bigram table has the sorted bigram `keys` and the indices of the `repeated` ones. Only
    repeated bigrams have a Chinese restaurant process seating to sample, so only they store a
    count (`customers`) and their two words (`contexts` and `dishes`). The words are indices into
    the shard's own sorted `vocabulary`, whose contiguous per-shard spans are described by
    `word_shards` and `sizes`. Bigrams are partitioned by their own hash to avoid skew from
    frequent words.
    """
    arrow_schema = ddl_to_arrow_schema(_SHARD_COUNTS_SCHEMA)
    sharding = Sharding(num_shards)

    def merge_counts(partials: pa.Table) -> pa.Table:
        merged_counts = {
            **_merge_unigram_counts(partials),
            **_merge_bigram_counts(partials, sharding),
        }
        return pa.table({"shard": partials["shard"][:1], **merged_counts}, arrow_schema)

    partials = map_texts(
        texts, partial(_count_slice, sharding=sharding), _PARTIAL_COUNTS_SCHEMA
    )
    grouped_by_shard = partials.repartitionById(num_shards, "shard").groupBy("shard")
    shard_counts = checkpoint_table(
        grouped_by_shard.applyInArrow(merge_counts, _SHARD_COUNTS_SCHEMA)
    )
    unigram_cols = "word_keys", "counts", "n_words", "n_tokens"
    unigrams = shard_counts.select("shard", *unigram_cols).withColumnRenamed(
        "word_keys", "keys"
    )
    return unigrams, shard_counts.drop(*unigram_cols).withColumnRenamed(
        "pair_keys", "keys"
    )


def sum_by(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, min_groups).astype(np.int64)


def _count_slice(docs: pa.RecordBatch, sharding: Sharding) -> Columns:
    tokens = Tokens.of(docs["text"])
    vocabulary, order = sort_hashes(tokens.vocabulary)
    unigram_counts = sharding.scatter(
        0, vocabulary, word_counts=np.bincount(tokens.codes)[order]
    )

    hashes, example_idx, counts = _sum_counts_by_key(tokens.pair_hashes())
    shards, sizes = sharding.spans(hashes)
    bigram_counts = {
        "shard": shards,
        "contexts": pack(
            tokens.vocabulary.take(tokens.contexts.take(example_idx)), sizes
        ),
        "words": pack(tokens.vocabulary.take(tokens.codes.take(example_idx)), sizes),
        "counts": pack(counts, sizes),
    }
    tables = [pa.table(unigram_counts), pa.table(bigram_counts)]
    combined = pa.concat_tables(tables, promote_options="default")
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _merge_unigram_counts(partials: pa.Table) -> Columns:
    keys, _, counts = _sum_counts_by_key(
        unpack_hashes(partials["keys"]), counts_in(partials["word_counts"])
    )
    return pack_row(
        word_keys=keys, counts=counts, n_words=len(keys), n_tokens=counts.sum()
    )


def _merge_bigram_counts(partials: pa.Table, sharding: Sharding) -> Columns:
    contexts = unpack_hashes(partials["contexts"])
    words = unpack_hashes(partials["words"])
    truncated_hashes = (splitmix64(contexts) + words) & (256**PAIR_KEY_BYTES - 1)
    keys, example_idx, counts = _sum_counts_by_key(
        truncated_hashes, counts_in(partials["counts"])
    )
    repeated_idx = np.flatnonzero(counts > 1)
    word_hashes = np.append(
        contexts[example_idx[repeated_idx]], words[example_idx[repeated_idx]]
    )
    codes = dense_rank_hashes(word_hashes)
    vocabulary = np.empty(codes.max(initial=-1) + 1, np.uint64)
    vocabulary[codes] = word_hashes
    word_shards, sizes = sharding.spans(vocabulary)
    return {"pair_keys": pack(keys, [len(keys)], PAIR_KEY_BYTES)} | pack_row(
        repeated=repeated_idx,
        customers=counts[repeated_idx],
        vocabulary=vocabulary,
        contexts=codes[: len(repeated_idx)],
        dishes=codes[len(repeated_idx) :],
        word_shards=word_shards,
        sizes=sizes,
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the index of one occurrence of each, and their total counts.

    If `counts` is omitted, each occurrence counts as 1.
    """
    sorted_keys, order = sort_hashes(keys)
    bounds = np.append(np.flatnonzero(group_start_mask(sorted_keys)), len(keys))
    cumulative_counts = (
        bounds if counts is None else offsets(counts.take(order)).take(bounds)
    )
    return (
        sorted_keys.take(bounds[:-1]),
        order.take(bounds[:-1]),
        np.diff(cumulative_counts),
    )
