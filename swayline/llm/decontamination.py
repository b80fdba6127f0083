"""Detect benchmark contamination in a corpus by approximate matching with spaced seeds.

A seed is the hash of the tokens at a mask's 1 positions; tokens at its 0 positions are ignored.
The masks are lossless: for any allowed set of substitutions in a window, at least one mask
placement avoids them all. Corpus seeds are prefiltered with a size-bounded Bloom filter, so only
likely hits are shuffled and the benchmark can be any size. Each hit is then verified token by
token.

Boilerplate, such as an instruction at the start of every item, causes skew: many windows share one
seed. Hits on these hot seeds are matched by joining on every substitution variant instead of by
pairwise comparison. This bounds the work per hit regardless of how similar the items are.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.llm.tables import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    checkpoint_table,
    checkpoint_and_clean_up,
)
from swayline.llm.text import indices, let, assign_span_groups, text_or_empty, words
from swayline.operators.bloom import apply_bloom_filter
from swayline.operators.lookup import LookupTable

# A run of letters and digits, or a single character in Chinese and Japanese, which have no spaces.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
# Seeds with more windows than this are treated as hot keys. Affects performance only, not results.
STOCK_WINDOWS = 64

_SEGMENT_TOKENS = 256


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `window` consecutive tokens of an item, with up to `substitutions` replaced.

    Items shorter than the window must match exactly and in full. Items with fewer than
    `min_tokens` tokens are ignored, because such short phrases also occur in clean text.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: Sequence[str] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_tokens <= self.window:
            raise ValueError(
                "min_tokens must lie between the shortest mask and the window"
            )
        seed_positions = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask, shift in self.placements
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in seed_positions):
                raise ValueError(f"the masks would miss substitutions at {replaced}")

    @property
    def placements(self) -> list[tuple[str, int]]:
        """All (mask, shift) pairs that fit within the window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]

    @property
    def variants(self) -> list[tuple[int, tuple[int, ...]]]:
        """All (length, substituted positions) pairs allowed for a match."""
        position_combos = (
            combinations(range(self.window), n) for n in range(self.substitutions + 1)
        )
        full_length = [
            (self.window, replaced) for combos in position_combos for replaced in combos
        ]
        return full_length + [
            (length, ()) for length in range(self.min_tokens, self.window)
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_leaked_tokens and leaks for each input row.

    `benchmark` must have item_id and text columns. Matching ignores case and punctuation. `leaks`
    is an array of (start, end, item_ids), with zero-based token offsets and an exclusive end. A
    window that matches several items is attributed to the closest match, with ties broken by
    lowest item_id; items with a null id still match. Null and empty texts on either side never
    match. Each row is evaluated on its own text, even if its doc_id is duplicated or null.
    """
    leaked_spans = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _find_leaked_spans(docs, benchmark, config)
    )
    leaks = F.coalesce("leaks", F.array())
    n_leaked = F.aggregate(
        leaks, F.lit(0).cast("long"), lambda acc, leak: acc + leak.end - leak.start
    )
    return join_on_row_key(docs.select(row_key()), leaked_spans, "left").select(
        "row_key.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        n_leaked.alias("n_leaked_tokens"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    leaked_spans = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _find_leaked_spans(docs, benchmark, config)
    )
    return join_on_row_key(
        pack_with_row_key(docs), leaked_spans.select("row_key"), "left_anti"
    ).select("doc.*")


def _find_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    best_item_id = F.min(F.struct("replaced", F.isnull("item_id"), "item_id"))[
        "item_id"
    ]
    matches = _find_matching_windows(docs, benchmark, config).withColumn(
        "end", F.expr("start + length")
    )
    spans = matches.groupBy("row_key", "start", "end").agg(
        best_item_id.alias("item_id")
    )

    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leak = F.struct(F.min("start").alias("start"), F.max("end").alias("end"), item_ids)
    merged = (
        assign_span_groups(spans).groupBy("row_key", "span_no").agg(leak.alias("leak"))
    )
    return merged.groupBy("row_key").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return matching windows: row_key, start, length, item_id, replaced (substitution count)."""
    seed_index = checkpoint_table(_benchmark_seeds(benchmark, config))
    hits = _find_candidate_hits(docs, seed_index, config)
    shifts = F.collect_set("shift").alias("shifts")
    seed_stats = seed_index.groupBy("seed").agg(F.count("*").alias("n"), shifts)
    hot_seeds = LookupTable(
        seed_stats.filter(F.col("n") > STOCK_WINDOWS).drop("n"), ["seed"]
    )
    if hot_seeds.table.isEmpty():
        return _match_by_comparison(hits, seed_index, config)

    hits = checkpoint_table(hot_seeds.join_in_one_pass(hits, "left"))
    rare_matches = _match_by_comparison(
        hits.filter("shifts IS NULL"), hot_seeds.join(seed_index, "left_anti"), config
    )
    hot_matches = _match_by_variant_join(
        hits.filter("shifts IS NOT NULL"),
        hot_seeds.join(seed_index, "left_semi"),
        config,
    )
    return rare_matches.unionByName(hot_matches)


def _match_by_comparison(
    hits: DataFrame, seed_index: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Compare the tokens around each hit with every benchmark window that shares its seed."""
    length = F.size("window")
    offset = F.col("lead") - F.col("shift")
    in_bounds = (offset >= 0) & (offset + length <= F.size("context"))
    mismatches = F.zip_with(
        F.slice("context", offset + 1, length), "window", lambda a, b: a != b
    )
    n_replaced = F.when(in_bounds, F.size(F.array_remove(mismatches, False)))
    max_replaced = F.when(length == config.window, config.substitutions).otherwise(0)
    verified = hits.join(seed_index.hint("merge"), "seed").filter(
        n_replaced <= max_replaced
    )
    start = (F.col("at") - F.col("shift")).alias("start")
    return verified.select(
        "row_key",
        start,
        length.alias("length"),
        "item_id",
        n_replaced.alias("replaced"),
    )


def _match_by_variant_join(
    hits: DataFrame, seed_index: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join variants of the windows around each hit to the deduplicated benchmark variants."""
    offset = F.col("lead") - F.col("shift")
    aligned_hits = hits.withColumn("shift", F.explode("shifts")).filter(offset >= 0)
    start = (F.col("at") - F.col("shift")).alias("start")
    window = F.slice("context", offset + 1, config.window).alias("window")
    doc_variants = _explode_variants(
        aligned_hits.select("row_key", start, window).distinct(), config
    )
    benchmark_variants = _explode_variants(
        seed_index.select("window", "item_id").distinct(), config
    )

    full_length = benchmark_variants.filter("length = size(window)")
    variant_index = checkpoint_table(
        full_length.groupBy("variant").agg(F.min("item_id").alias("item_id"))
    )
    candidates = apply_bloom_filter(
        doc_variants.filter("length <= size(window)"), variant_index, F.col("variant")
    )
    matches = candidates.join(variant_index.hint("merge"), "variant")
    return matches.select("row_key", "start", "length", "item_id", "replaced")


def _explode_variants(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode each `window` into one row per `variant`, a hash of the non-substituted tokens."""
    specs = [
        {
            "length": length,
            "replaced": len(positions),
            "kept": sorted({*range(length)} - {*positions}),
        }
        for length, positions in config.variants
    ]
    fields = "length: int, replaced: int, kept: array<int>"
    spec_array = F.from_json(F.lit(json.dumps(specs)), f"array<struct<{fields}>>")
    tokens = (F.get("window", F.get("kept", pos)) for pos in range(config.window))
    exploded = windows.select("*", F.inline(spec_array))
    return exploded.withColumn("variant", F.xxhash64("length", "kept", *tokens))


def _benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per seed of each distinct benchmark `window`, with the seed's `shift`."""

    def build_sliding_windows(tokens: Column) -> Column:
        starts = indices(F.greatest(F.size(tokens) - config.window + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.slice(tokens, start + 1, config.window)
        )

    window = F.col("window")
    windows = benchmark.select(
        "item_id",
        F.explode(let(_hashed_tokens(), build_sliding_windows)).alias("window"),
    )
    valid_windows = windows.filter(F.size(window) >= config.min_tokens)
    distinct_windows = valid_windows.groupBy(window).agg(
        F.min("item_id").alias("item_id")
    )
    seed_structs = (
        F.struct(
            F.lit(shift).alias("shift"),
            _hash_spaced_seed(window, F.lit(shift), mask).alias("seed"),
        )
        for mask, shift in config.placements
    )
    return distinct_windows.select("*", F.inline(F.array(*seed_structs))).filter(
        F.isnotnull("seed")
    )


def _find_candidate_hits(
    docs: DataFrame, seed_index: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the corpus seeds that pass the Bloom filter, with their surrounding `context` tokens.

    `at` is the seed's token offset in the document, and `lead` is its offset in `context`. Texts
    are split into overlapping segments so that row size does not grow with document length.
    """
    overlap = config.window - 1

    def split_into_segments(tokens: Column) -> Column:
        starts = indices(F.size(tokens), _SEGMENT_TOKENS)
        return F.transform(
            starts, lambda start: F.slice(tokens, start + 1, _SEGMENT_TOKENS + overlap)
        )

    segments = F.posexplode(let(_hashed_tokens(), split_into_segments)).alias(
        "segment", "tokens"
    )
    tokens, pos = F.col("tokens"), F.col("place")
    positions = docs.select(row_key(), "text").select("row_key", segments)
    positions = positions.withColumn("place", F.explode(indices(F.size(tokens))))
    seeds = F.explode(
        F.array(*(_hash_spaced_seed(tokens, pos, mask) for mask in config.masks))
    )
    context_offset = F.least(pos, F.lit(overlap))
    return apply_bloom_filter(
        positions.withColumn("seed", seeds), seed_index, F.col("seed")
    ).select(
        "row_key",
        "seed",
        (F.col("segment") * _SEGMENT_TOKENS + pos).alias("at"),
        context_offset.alias("lead"),
        F.slice(tokens, pos - context_offset + 1, context_offset + config.window).alias(
            "context"
        ),
    )


def _hashed_tokens() -> Column:
    return F.transform(
        words(F.lower(text_or_empty()), TOKEN_PATTERN), lambda token: F.xxhash64(token)
    )


def _hash_spaced_seed(tokens: Column, start: Column, mask: str) -> Column:
    """Hash the tokens selected by `mask` at `start`, or return null if it extends past the end."""
    selected_tokens = (F.get(tokens, start + pos) for pos in _set_bit_positions(mask))
    return F.when(
        start + len(mask) <= F.size(tokens),
        F.xxhash64(F.lit(int(mask, 2)), *selected_tokens),
    )
