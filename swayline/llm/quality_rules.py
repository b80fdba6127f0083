"""Quality rules with cutoffs calibrated to give a statistical bound on the false rejection rate.

Each rule has a predefined grid of cutoffs. The documents labelled good in a stratum form a holdout
set, on which an exact binomial test checks each cutoff's false rejection rate. Tests run from the
most lenient cutoff to the strictest and stop at the first failure (fixed-sequence testing), so no
multiple-testing correction is needed within a grid. The significance level is split across strata
and rules (Bonferroni). This is the "Learn then Test" method (Angelopoulos et al., 2021). It assumes
that the labelled documents are a random sample of their stratum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.llm.tables import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    checkpoint_table,
    checkpoint_and_clean_up,
)
from swayline.llm.text import (
    WORD_PATTERN,
    count_matches,
    indices,
    let,
    text_or_empty,
    words,
)
from swayline.operators.lookup import LookupTable

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio of metric `count` to metric `per` exceeds the cutoff."""

    name: str
    count: str
    per: str
    cutoffs: Sequence[float]


RULES = (
    QualityRule(
        "symbols", "n_symbols", "n_words", (0.1, 0.15, 0.2, 0.3, 0.5, 1.0, 2.0)
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", (0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
    ),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
    ),
    QualityRule("repetition", "n_repeat_words", "n_words", (0.3, 0.35, 0.4, 0.45)),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the fixed base rules and the calibrated rules' false rejection guarantee.

    With probability `confidence`, in all strata simultaneously, the calibrated rules together reject
    at most `max_false_rejection` of the good documents that pass the base rules. A stratum with too
    few labels for this guarantee falls back to the corpus-wide cutoffs, or has no cutoffs if
    `borrow_cutoffs` is False.
    """

    stratum: str = "source"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    borrow_cutoffs: bool = True
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "a policy needs rules, a rate in (0, 1) and a confidence in (0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate each row against the quality rules.

    Returns doc_id, the `METRIC_COLUMNS`, base_failed, kept, failed_rules, guarantee and cutoffs.

    `labels` has doc_id and quality columns; a document is good if all its non-null labels are 1.
    `guarantee` is the level at which the cutoffs were calibrated: "stratum", "corpus" or "none". A
    rule with no calibrated cutoff rejects nothing, so without labels only the base rules apply.

    A null text has no words and fails the base rules. A null stratum is treated as its own stratum.
    A row with a null doc_id is evaluated but has no label. Duplicate rows get the same result and
    count once in the holdout set. A value equal to its cutoff passes.
    """
    results = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _evaluate_rules(docs, labels, policy)
    )
    diagnostic_columns = "failed_rules", "guarantee", "cutoffs"
    return results.select(
        "row_key.doc_id", *METRIC_COLUMNS, "base_failed", "kept", *diagnostic_columns
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    results = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _evaluate_rules(docs, labels, policy)
    )
    rejected_keys = results.filter("NOT kept").select("row_key").distinct()
    return join_on_row_key(
        pack_with_row_key(docs, policy.stratum), rejected_keys, "left_anti"
    ).select("doc.*")


def log_binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return log P(Binomial(trials, rate) <= successes), summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc.term + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * math.log1p(-rate)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.aggregate(indices(successes.cast("int")), initial, add_term).total


def _evaluate_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    metrics = checkpoint_table(_compute_metrics(docs, policy))
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    eligible = metrics.filter("NOT base_failed").withColumn(
        "doc_id", F.col("row_key.doc_id")
    )
    holdout = eligible.distinct().join(
        min_labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    calibrated = checkpoint_table(_calibrate_cutoffs(holdout, policy))

    corpus_row = (
        calibrated.filter("stratum IS NULL").first() if policy.borrow_cutoffs else None
    )
    corpus_cutoffs = corpus_row.cutoffs if corpus_row else {}
    fallback = F.map_from_arrays(
        F.lit([*corpus_cutoffs]), F.lit([*corpus_cutoffs.values()])
    )
    cutoffs = F.coalesce("cutoffs", fallback.cast("map<string, double>"))
    guarantee = F.when(F.isnotnull("cutoffs"), "stratum").otherwise(
        "corpus" if corpus_row else "none"
    )
    failure_exprs = (
        F.when(_rule_ratio(rule) > cutoffs[rule.name], rule.name)
        for rule in policy.rules
    )
    failed_rules = F.array_compact(F.array(*failure_exprs))
    with_cutoffs = LookupTable(
        calibrated.filter("stratum IS NOT NULL"), ["stratum"]
    ).join(metrics, "left")
    return with_cutoffs.withColumns(
        {
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
            "failed_rules": failed_rules,
            "guarantee": guarantee,
            "cutoffs": cutoffs,
        }
    )


def _calibrate_cutoffs(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return each rule's strictest valid cutoff per stratum and corpus-wide (null stratum)."""
    rejection_counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(float(cutoff)).alias("cutoff"),
            F.count_if(_rule_ratio(rule) > cutoff).alias("rejected"),
        )
        for rule in policy.rules
        for cutoff in rule.cutoffs
    ]
    agg_exprs = F.count("*").alias("n"), F.array(*rejection_counts).alias("trials")
    n, n_rejected = F.col("n"), F.col("rejected")
    max_rate = policy.max_false_rejection / len(policy.rules)
    alpha = (1 - policy.confidence) / len(policy.rules)
    # Exclude strata too small to pass any test from the Bonferroni correction (Tarone, 1990).
    is_testable = F.pow(F.lit(1 - max_rate), n) <= alpha
    strata = checkpoint_table(
        holdout.rollup("stratum").agg(*agg_exprs).filter(is_testable)
    )
    alpha /= max(strata.count(), 1)

    # At or above the mean, the p-value exceeds 0.5, so skip computing the CDF.
    passes_test = (n_rejected < n * max_rate) & (
        log_binomial_cdf(n_rejected, n, max_rate) <= math.log(alpha)
    )
    lenient_first_window = Window.partitionBy("stratum", "rule").orderBy(
        F.desc("cutoff")
    )
    tests = strata.select("stratum", "n", F.inline("trials"))
    valid_cutoffs = tests.withColumn(
        "proven", F.every(passes_test).over(lenient_first_window)
    ).filter("proven")
    strictest = valid_cutoffs.groupBy("stratum", "rule").agg(
        F.min("cutoff").alias("cutoff")
    )
    cutoffs_by_rule = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("rule", "cutoff")))
    )
    return strictest.groupBy("stratum").agg(cutoffs_by_rule.alias("cutoffs"))


def _rule_ratio(rule: QualityRule) -> Column:
    return F.col(rule.count) / F.greatest(rule.per, F.lit(1))


def _compute_metrics(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        row_key(policy.stratum),
        F.struct(F.col(policy.stratum).alias("name")).alias("stratum"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        count_matches(text, r"[#*$%&|<>]").alias("n_symbols"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("words")),
    }
    metrics = tokenized.withColumns(
        {name: expr.cast("long") for name, expr in count_exprs.items()}
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < policy.min_words) | (
        100 * n_repeats > policy.max_repeat_percent * n_words
    )
    return metrics.drop("words", "lines").withColumn("base_failed", base_failed)


def _count_words_in_repeated_trigrams(tokens: Column) -> Column:
    """Count the words in trigrams that occur more than once. Sorting makes duplicates adjacent."""
    n_trigrams = F.greatest(F.size(tokens) - 2, F.lit(0))
    shifted = (
        F.slice(tokens, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted, indices(n_trigrams).alias("at"))
    )

    def find_repeated_positions(trigrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            current, following = trigrams[i], trigrams[i + 1]
            return (
                (current.c == following.c)
                & (current.b == following.b)
                & (current.a == following.a)
            )

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(trigrams[i + j].at + offset for j in (0, 1) for offset in (0, 1, 2))
            )

        return F.flatten(
            F.transform(
                F.filter(indices(F.size(trigrams) - 1), equals_next), get_word_positions
            )
        )

    return F.size(F.array_distinct(let(sorted_trigrams, find_repeated_positions)))
