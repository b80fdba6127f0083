"""Weighted source mixing using hash-threshold sampling, without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
the documents whose hash is below a threshold. A histogram of word counts by source and hash bucket
locates the bucket containing the threshold, and only that bucket is split into finer ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.llm.tables import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    checkpoint_table,
    checkpoint_and_clean_up,
)
from swayline.llm.text import WORD_PATTERN, count_matches, text_or_empty
from swayline.operators.lookup import LookupTable

# Maps a source name to its weight. Applied to a DataFrame with one row per source.
WeightFunction = Callable[[Column], Column]

_HASH_BITS = 60
_BUCKET_BITS = 10
_QUOTA_KEYS = ["source", "budget"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[index % len(weights)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per input row and budget.

    Returns doc_id, size, source_size, target, taken, copies, source and budget.

    Sizes are word counts. A budget is a fraction of the total word count, allocated to sources by
    weight. Each target is capped at `max_epochs` times the source size; the excess is redistributed
    to the other sources, or dropped if all are capped. Sources without a positive weight are not
    sampled. Documents are sampled whole, `copies` times, so a source misses its target by at most
    half a document. Mixes are nested: a larger budget never yields fewer copies of a document.

    A null source is treated as its own source, and null text has size 0. The hash depends only on
    id, text, source and `seed`, so the plan is deterministic. Duplicate rows with the same id, text
    and source are each counted, but are included or excluded together as one document.
    """
    plan = _build_mix_plan(docs, weights, budgets, max_epochs, seed)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    source = F.col("source.name").alias("source")
    return plan.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        source,
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, numbering its copies from 1 in `epoch`.

    An existing `epoch` column is overwritten. All other columns are unchanged.
    """
    plan = _build_mix_plan(docs, weights, [budget], max_epochs, seed)
    selected = plan.filter("copies > 0").select("row_key", "copies").distinct()
    epoch = F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    replicated = join_on_row_key(pack_with_row_key(docs, "source"), selected).select(
        "doc", epoch
    )
    doc_with_epoch = F.col("doc").withField("epoch", F.col("epoch"))
    return replicated.select(doc_with_epoch.alias("doc")).select("doc.*")


def _build_mix_plan(
    docs: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float],
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs budgets that aren't negative, and at least one epoch"
        )

    def build() -> DataFrame:
        source = F.struct(F.col("source").alias("name")).alias("source")
        size = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
        row_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row_key"), 64 - _HASH_BITS
        )
        doc_sizes = checkpoint_table(
            docs.select(row_key("source"), source, size)
        ).withColumn("hash", row_hash)
        quotas = checkpoint_table(
            _compute_quotas(doc_sizes, weights, budgets, max_epochs)
        )
        quotas_with_thresholds = quotas.join(
            _compute_hash_thresholds(doc_sizes, quotas), _QUOTA_KEYS, "left"
        )
        has_extra_copy = F.col("hash") < F.coalesce("threshold", F.lit(0))
        copies = F.col("epochs") + has_extra_copy.cast("int")
        return (
            _explode_by_budget(doc_sizes, quotas_with_thresholds)
            .withColumn("copies", copies)
            .drop("hash")
        )

    return checkpoint_and_clean_up(docs.sparkSession, build)


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: WeightFunction,
    budgets: Sequence[float],
    max_epochs: int,
) -> DataFrame:
    """Compute the target per source and budget, as full `epochs` plus remaining words (`wanted`).

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that the
    first k are saturated gives a candidate level (words per unit weight) for the rest, and the true
    level is the maximum over all k.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = F.col("room")
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weights(F.col("source.name")), F.lit(0.0)))
        .withColumn("room", F.when(weight > 0, size * max_epochs).otherwise(0))
        .withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
    )
    budget_window = Window.partitionBy("budget")
    capacity_window = budget_window.orderBy(
        F.try_divide(capacity, weight).desc_nulls_last(), "source"
    )
    saturated_capacity = F.sum(capacity).over(budget_window) - F.sum(capacity).over(
        capacity_window
    )
    remaining_words = (
        F.col("budget") * F.sum(size).over(budget_window) - saturated_capacity
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, F.sum(weight).over(capacity_window))
    )
    targets = levels.withColumn(
        "target", F.least(capacity, weight * F.max("level").over(budget_window))
    )
    epochs = F.floor(F.col("target") / F.greatest(size, F.lit(1))).cast("int")
    remainder = F.col("target") - epochs * size
    return targets.select(
        *_QUOTA_KEYS, size, "target", epochs.alias("epochs"), remainder.alias("wanted")
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each quota with a remainder, find the hash threshold whose word count best matches it."""
    remainders = quotas.filter("wanted > 0").select(*_QUOTA_KEYS, "wanted")
    candidates = _explode_by_budget(doc_sizes.drop("row_key"), remainders)
    thresholds = quotas.select(
        *_QUOTA_KEYS, F.lit(0).cast("long").alias("threshold")
    ).filter(F.lit(False))
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = LookupTable(_find_boundary_buckets(candidates, shift), _QUOTA_KEYS)
        include_boundary = (2 * F.col("left") >= F.col("words")).cast("int")
        resolved = boundaries.table.filter("low = high")
        thresholds = thresholds.union(
            resolved.select(*_QUOTA_KEYS, F.col("low") + include_boundary)
        )
        if boundaries.table.filter("low < high").isEmpty():
            break
        boundary_rows = boundaries.join(candidates).filter(
            "low < high AND hash BETWEEN low AND high"
        )
        candidates = checkpoint_table(
            boundary_rows.select(
                *_QUOTA_KEYS, "size", "hash", F.col("left").alias("wanted")
            )
        )
    return thresholds


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the hash bucket in which the cumulative word count reaches each quota.

    Returns the bucket's hash range, its word count, and the quota remaining at its start (`left`).
    """
    histogram = candidates.groupBy(
        *_QUOTA_KEYS, "wanted", F.shiftright("hash", shift)
    ).agg(
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
        F.sum("size").alias("words"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(*_QUOTA_KEYS).orderBy("low")
    ) - F.col("words")
    remaining_words = (F.col("wanted") - preceding_words).alias("left")
    buckets = histogram.select(*_QUOTA_KEYS, "low", "high", "words", remaining_words)
    return buckets.filter("left > 0 AND left <= words")


def _explode_by_budget(df: DataFrame, quotas: DataFrame) -> DataFrame:
    quota_list = F.collect_list(F.struct(*quotas.drop("source").columns)).alias(
        "quotas"
    )
    by_source = LookupTable(quotas.groupBy("source").agg(quota_list), ["source"])
    return by_source.join(df).select(*df.columns, F.inline("quotas"))
