"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes the previous stage's output and `sf_dir`, the folder containing the `documents`,
`labels` and `benchmark` tables. See each stage's operator for how it handles nulls, duplicate
rows and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swayline.cli import main
from swayline.llm.decontamination import drop_contaminated
from swayline.llm.jobs import MIX_BUDGET, SOURCE_WEIGHTS
from swayline.llm.mixing import cyclic_weights, mix_sources
from swayline.llm.near_duplicates import drop_near_duplicates
from swayline.llm.quality_rules import drop_low_quality
from swayline.llm.repeated_passages import cut_repeated_passages
from swayline.llm.tables import read_corpus_table, checkpoint_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents, using thresholds tuned to retain good ones."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but the first document containing them."""
    return cut_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to twice to match the source weights; `epoch` numbers the copies."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
