"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant
whose customers are the tokens that follow it and whose dishes are the distinct words among them.
Each table contributes one customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word. Seating arrangements are drawn by
blocked Gibbs sampling, and scores use the mean prediction of the last few sweeps.

No unigrams or bigrams are pruned. The model stays sharded, and only aggregates are collected to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.llm.batches import (
    Columns,
    group_start_mask,
    map_batches,
    map_texts,
    offsets,
)
from swayline.llm.bigrams import (
    PAIR_KEY_BYTES,
    TOKENS_SCHEMA,
    Tokens,
    count_unigrams_and_bigrams,
    sum_by,
)
from swayline.llm.seating import (
    STRENGTH_GRID,
    draw_index,
    sample_new_table_weights,
    sample_table_counts,
    strength_log_likelihoods,
)
from swayline.llm.shards import (
    Sharding,
    counts_in,
    unpack_floats,
    unpack_hashes,
    meet,
    pack_row,
    pack,
    dense_rank_hashes,
    sort_hashes,
)
from swayline.llm.tables import checkpoint_table, checkpoint_and_clean_up

SHARD_TEXT_BYTES = 8 * 1024 * 1024

_PARENT_STRENGTH = 1.0

_REQUESTS_SCHEMA = "block long, shard long, keys binary"
# Per word shard: the bigram blocks that use it, the word count per block, and those words' indices.
_ROUTE_COLUMNS = ("blocks", "sizes", "places")
_ROUTES_SCHEMA = ", ".join(f"{name} binary" for name in _ROUTE_COLUMNS)
_FACTORS_SCHEMA = "block long, shard long, openness binary, popularity binary"
_SEATING_SCHEMA = (
    "block long, shard long, tables binary, joined_in binary, joined_for binary"
)
_RESTAURANTS_SCHEMA = (
    f"shard long, {_ROUTES_SCHEMA}, tables binary, sent_up binary, tables_up binary,"
    " parent_customers long, parent_tables long, evidence array<double>"
)
# Per word: the table count of its own restaurant, and its customer and table counts in the parent.
_SAMPLED_COLUMNS = ("tables", "sent_up", "tables_up")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SweepState:
    """Global state shared by all shards after one Gibbs sweep."""

    seed: int
    number: int
    shards: int
    known_words: int
    discount: float
    strength: float
    parent_customers: int
    parent_tables: int

    @property
    def words(self) -> Sharding:
        return Sharding(self.shards)

    @property
    def pairs(self) -> Sharding:
        return Sharding(self.shards, PAIR_KEY_BYTES)

    def random(self, step: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same numbers."""
        return np.random.default_rng([self.seed, self.number, step, shard])

    def parent_probability(self, discounted_counts: np.ndarray) -> np.ndarray:
        """Return word probabilities in the parent, given `customers - discount * tables`."""
        new_table_weight = _PARENT_STRENGTH + self.discount * self.parent_tables
        total = _PARENT_STRENGTH + self.parent_customers
        return (discounted_counts + new_table_weight / (self.known_words + 1)) / total


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its unigram and bigram `shards`, and the Gibbs `samples` it averages."""

    shards: DataFrame
    samples: Sequence[SweepState]
    train_tokens: int

    def score(self, docs: DataFrame, num_passes: int = 2) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each row.

        `score` is the log10 probability of the text's words and end-of-text token. `base_score` is
        the same under a unigram model with add-0.5 smoothing. Null text is treated as empty, so it
        has only the end-of-text token. Rows are scored independently, even if they share a doc_id.

        The lookups need scratch space of twice the text size. Rows are split across `num_passes`
        sequential passes that reuse this space, at the cost of reading the model once per pass.
        """
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(num_passes))
        passes = (
            partial(self._scores, docs.filter(bucket == n)) for n in range(num_passes)
        )
        scores = reduce(
            DataFrame.union,
            (checkpoint_and_clean_up(docs.sparkSession, p) for p in passes),
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _scores(self, docs: DataFrame) -> DataFrame:
        """Score texts in blocks, looking up each distinct word and bigram once per block."""
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        encoded = map_texts(texts, _encode, f"doc_ids array<long>, {TOKENS_SCHEMA}")
        blocks = checkpoint_table(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        last_sweep = self.samples[-1]

        words = self.shards.filter("length = 1").drop("length", "customers", "joined")
        pairs = self.shards.filter("length = 2").select(
            "shard", "keys", "customers", "joined"
        )
        pair_replies = checkpoint_table(
            last_sweep.pairs.lookup(
                pairs,
                _build_shard_requests(
                    blocks, last_sweep.pairs, _distinct_bigram_hashes
                ),
            )
        )
        word_requests = _build_shard_requests(
            blocks.select("block", "vocabulary"), last_sweep.words, _sorted_vocabulary
        )
        word_replies = checkpoint_table(last_sweep.words.lookup(words, word_requests))
        replies = pair_replies.unionByName(word_replies, allowMissingColumns=True)
        kernel = partial(
            _score_block, samples=self.samples, train_tokens=self.train_tokens
        )
        return meet(blocks, replies, "block", kernel, _SCORES_SCHEMA)


def train_language_model(
    docs: DataFrame,
    discount: float = 0.8,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model on the `text` of all rows, including duplicates. Null text is treated as empty.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. The chain starts with one
    table per dish, as in Kneser-Ney smoothing. The contexts' strength parameter is sampled along
    with the seating during the `burn_in` sweeps, then fixed for the `samples` retained sweeps. If
    the input is empty, every word maps to the unknown word and has probability 1.
    """
    if not 0 < discount < 1 or burn_in < 0 or samples < 1:
        raise ValueError(
            "the discount must lie in (0, 1), and at least one sweep must be kept"
        )
    texts = docs.select("text")
    total_bytes = texts.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")
    ).first()[0]
    sampler = _GibbsSampler(
        texts, max(math.ceil(total_bytes / shard_text_bytes), 1), discount, seed
    )
    shards = checkpoint_and_clean_up(
        docs.sparkSession, lambda: sampler.run(burn_in, samples)
    )
    return LanguageModel(shards, sampler.kept, sampler.train_tokens)


class _GibbsSampler:
    """Runs the chain, checkpointing each sweep so a lost executor costs only its running tasks."""

    def __init__(self, texts: DataFrame, num_shards: int, discount: float, seed: int):
        self.texts = texts
        self.sweep = SweepState(
            seed, 0, num_shards, 0, discount, 1.0, parent_customers=0, parent_tables=0
        )
        self.kept: list[SweepState] = []
        self.train_tokens = 0

    def run(self, burn_in: int, samples: int) -> DataFrame:
        words, pairs = count_unigrams_and_bigrams(self.texts, self.sweep.shards)
        totals = words.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        vocab_size, self.train_tokens = (total or 0 for total in totals)
        self.sweep = replace(
            self.sweep, known_words=vocab_size, parent_tables=vocab_size
        )
        word_shards = words.select("shard", "keys", "counts")
        dishes = pairs.drop("keys", "repeated").withColumnRenamed("shard", "block")
        words = self._route(word_shards, dishes)
        dishes = dishes.drop("vocabulary")

        seating = _map_rows(dishes, _initialize_seating, _SEATING_SCHEMA)
        restaurants = self._seat_parent(words, seating, adapt=burn_in > 0)
        seatings = []
        for iteration in range(1, burn_in + samples + 1):
            self.sweep = replace(self.sweep, number=iteration)
            is_retained = iteration > burn_in
            seating = self._seat_contexts(dishes, restaurants)
            seating = checkpoint_table(seating) if is_retained else seating
            restaurants = self._seat_parent(words, seating, adapt=not is_retained)
            if is_retained:
                sample_columns = (
                    F.col(name).alias(f"{name}_{iteration}")
                    for name in _SAMPLED_COLUMNS
                )
                sample = restaurants.select("shard", *sample_columns)
                word_shards = word_shards.join(sample.hint("merge"), "shard")
                tables = seating.select(F.col("block").alias("shard"), "tables")
                seatings.append(tables.filter(F.length("tables") > 0))
                self.kept.append(self.sweep)

        pair_shards = meet(
            pairs.select("shard", "keys", "repeated", "customers"),
            reduce(DataFrame.union, seatings),
            "shard",
            _aggregate_bigram_samples,
            "shard long, keys binary, customers binary, joined binary",
        )
        unigrams = word_shards.withColumn("length", F.lit(1))
        return unigrams.unionByName(pair_shards.withColumn("length", F.lit(2)), True)

    def _route(self, words: DataFrame, dishes: DataFrame) -> DataFrame:
        """Resolve the bigrams' word indices once, so sweeps can shuffle values without keys."""
        sharding = self.sweep.words
        requests = _build_shard_requests(
            dishes.select("block", "vocabulary"), sharding, _sorted_vocabulary
        )
        schema = f"shard long, counts binary, {_ROUTES_SCHEMA}"
        kernel = partial(_build_routes, sharding=sharding)
        return checkpoint_table(
            meet(words, requests, "shard", kernel, schema, order="block")
        )

    def _seat_contexts(self, dishes: DataFrame, restaurants: DataFrame) -> DataFrame:
        factors = _map_rows(
            restaurants, partial(_sample_factors, sweep=self.sweep), _FACTORS_SCHEMA
        )
        return meet(
            dishes,
            factors,
            "block",
            partial(_resample_bigram_seating, sweep=self.sweep),
            _SEATING_SCHEMA,
        )

    def _seat_parent(
        self, words: DataFrame, seating: DataFrame, adapt: bool
    ) -> DataFrame:
        reports = seating.drop("tables")
        kernel = partial(_resample_parent_seating, sweep=self.sweep)
        restaurants = checkpoint_table(
            meet(words, reports, "shard", kernel, _RESTAURANTS_SCHEMA, order="block")
        )

        evidence = [F.col("evidence")[i] for i in range(len(STRENGTH_GRID))]
        sums = restaurants.agg(
            *map(F.sum, ["parent_customers", "parent_tables", *evidence])
        )
        customers, tables, *log_likelihoods = (total or 0 for total in sums.first())
        self.sweep = replace(
            self.sweep, parent_customers=customers, parent_tables=tables
        )
        if adapt:
            strength = STRENGTH_GRID[
                draw_index(np.array(log_likelihoods), self.sweep.random(0))
            ]
            self.sweep = replace(self.sweep, strength=float(strength))
        return restaurants


def _map_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def apply_per_row(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (kernel(batch.slice(row, 1)) for row in range(len(batch)))

    return map_batches(df, apply_per_row, schema)


def _build_shard_requests(
    blocks: DataFrame,
    sharding: Sharding,
    get_hashes: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    def build_requests(row: pa.RecordBatch) -> Columns:
        return sharding.scatter(row["block"][0].as_py(), get_hashes(row))

    return _map_rows(blocks, build_requests, _REQUESTS_SCHEMA)


def _sorted_vocabulary(block: pa.RecordBatch) -> np.ndarray:
    return np.sort(unpack_hashes(block["vocabulary"]))


def _distinct_bigram_hashes(block: pa.RecordBatch) -> np.ndarray:
    hashes = np.sort(Tokens.from_row(block).pair_hashes())
    return hashes[group_start_mask(hashes)]


def _build_routes(words: pa.Table, asked: pa.Table, sharding: Sharding) -> Columns:
    word_indices, sizes = sharding.find(asked, words)
    routes = pack_row(
        blocks=asked["block"].to_numpy(), sizes=sizes, places=word_indices
    )
    return {"shard": words["shard"], "counts": words["counts"], **routes}


def _initialize_seating(block: pa.RecordBatch) -> Columns:
    return _build_seating_rows(
        block, lambda customers, contexts, dishes: np.ones_like(customers)
    )


def _resample_bigram_seating(
    block: pa.Table, replies: pa.Table, sweep: SweepState
) -> Columns:
    new_table_weights = unpack_floats(replies["openness"])
    parent_probs = unpack_floats(replies["popularity"])
    rng = sweep.random(1, block["block"][0].as_py())

    def sample_tables(
        customers: np.ndarray, contexts: np.ndarray, dishes: np.ndarray
    ) -> np.ndarray:
        weights = new_table_weights[contexts] * parent_probs[dishes]
        return sample_table_counts(customers, weights, sweep.discount, rng)

    return _build_seating_rows(block, sample_tables)


def _build_seating_rows(
    block: pa.Table | pa.RecordBatch, get_table_counts: Callable[..., np.ndarray]
) -> Columns:
    """Count the customers that joined an existing table, by context and by dish.

    Returns one row per word shard. The first row also holds the table counts for the whole block.
    """
    customers, contexts, dishes = (
        counts_in(block[n]) for n in ("customers", "contexts", "dishes")
    )
    shards = counts_in(block["word_shards"])
    sizes = counts_in(block["sizes"])
    tables = get_table_counts(customers, contexts, dishes)
    return {
        "block": np.full(len(shards), block["block"][0].as_py()),
        "shard": shards,
        "tables": pack(tables, len(tables) * (np.arange(len(shards)) == 0)),
        "joined_in": pack(sum_by(contexts, customers - tables, sizes.sum()), sizes),
        "joined_for": pack(sum_by(dishes, customers - tables, sizes.sum()), sizes),
    }


def _resample_parent_seating(
    words: pa.Table, reports: pa.Table, sweep: SweepState
) -> Columns:
    """Resample the parent restaurant's table counts for one word shard.

    A word occurs equally often as a context and as a dish, so one count serves both roles.
    Subtracting the customers that joined an existing table gives the number of tables.
    """
    shard = words["shard"][0].as_py()
    word_indices = counts_in(words["places"])
    counts = counts_in(words["counts"])
    tables = counts - sum_by(word_indices, counts_in(reports["joined_in"]), len(counts))
    parent_customers = counts - sum_by(
        word_indices, counts_in(reports["joined_for"]), len(counts)
    )

    new_table_weight = sample_new_table_weights(
        sweep.parent_tables, sweep.discount, _PARENT_STRENGTH, sweep.random(2)
    )
    weights = np.full(len(counts), new_table_weight / (sweep.known_words + 1))
    parent_tables = sample_table_counts(
        parent_customers, weights, sweep.discount, sweep.random(3, shard)
    )
    return {name: words[name] for name in _ROUTE_COLUMNS} | pack_row(
        shard=shard,
        tables=tables,
        sent_up=parent_customers,
        tables_up=parent_tables,
        parent_customers=parent_customers.sum(),
        parent_tables=parent_tables.sum(),
        evidence=pa.array(strength_log_likelihoods(counts, tables, sweep.discount)),
    )


def _sample_factors(words: pa.RecordBatch, sweep: SweepState) -> Columns:
    """Sample each word's new-table weight as a context and its probability in the parent.

    Returns one row per block, with the factors for the words that block uses.
    """
    shard = words["shard"][0].as_py()
    tables, parent_customers, parent_tables = (
        counts_in(words[name]) for name in _SAMPLED_COLUMNS
    )
    rng = sweep.random(4, shard)
    new_table_weights = sample_new_table_weights(
        tables, sweep.discount, sweep.strength, rng
    )
    parent_probs = sweep.parent_probability(
        rng.gamma(parent_customers - sweep.discount * parent_tables)
    )
    blocks, sizes, word_indices = (counts_in(words[name]) for name in _ROUTE_COLUMNS)
    return {
        "block": blocks,
        "shard": np.full(len(blocks), shard),
        "openness": pack(new_table_weights[word_indices], sizes),
        "popularity": pack(parent_probs[word_indices], sizes),
    }


def _aggregate_bigram_samples(pairs: pa.Table, seatings: pa.Table) -> Columns:
    """Return each bigram's customer count and its sum of `customers - tables` over the samples."""
    keys = pairs["keys"][0].as_py()
    repeated = counts_in(pairs["repeated"])
    customers = np.ones(len(keys) // PAIR_KEY_BYTES, np.int64)
    customers[repeated] = counts_in(pairs["customers"])
    tables = counts_in(seatings["tables"]).reshape(len(seatings), len(repeated))
    joined = np.zeros_like(customers)
    joined[repeated] = (customers[repeated] - tables).sum(axis=0)
    return pack_row(
        shard=pairs["shard"][0].as_py(), keys=keys, customers=customers, joined=joined
    )


def _encode(docs: pa.RecordBatch) -> Columns:
    return {**pack_row(doc_ids=docs["doc_id"]), **Tokens.of(docs["text"]).as_row()}


def _score_block(
    block: pa.Table, replies: pa.Table, samples: Sequence[SweepState], train_tokens: int
) -> Columns:
    """Score each text in a block, averaging the bigram probabilities over the samples.

    P(w | u) = (c(u, w) - d t(u, w) + (strength + d t(u)) P(w)) / (strength + c(u)).
    """
    tokens = Tokens.from_row(block)
    last_sweep = samples[-1]
    _, order = sort_hashes(tokens.vocabulary)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    word_indices = ranks.take(tokens.codes)
    context_indices = ranks.take(tokens.contexts)
    counts = counts_in(replies["counts"])
    customers = counts_in(replies["customers"])

    mean_tables = customers - counts_in(replies["joined"]) / len(samples)
    numerator = (customers - last_sweep.discount * mean_tables)[
        dense_rank_hashes(tokens.pair_hashes())
    ]
    for sweep in samples:
        tables, parent_customers, parent_tables = (
            counts_in(replies[f"{n}_{sweep.number}"]) for n in _SAMPLED_COLUMNS
        )
        parent_probs = sweep.parent_probability(
            parent_customers - sweep.discount * parent_tables
        ) / len(samples)
        numerator += (sweep.strength + sweep.discount * tables)[
            context_indices
        ] * parent_probs[word_indices]
    unigram_log_probs = np.log10(
        (counts + 0.5) / (train_tokens + 0.5 * (last_sweep.known_words + 1))
    )

    sum_by_text = partial(np.add.reduceat, indices=offsets(tokens.lengths)[:-1])
    return {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": tokens.lengths,
        "n_known": sum_by_text(np.sign(counts)[word_indices]),
        "base_score": sum_by_text(unigram_log_probs[word_indices]),
        "score": sum_by_text(
            np.log10(numerator / (last_sweep.strength + counts[context_indices]))
        ),
    }
