import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from swayline.llm.quality_rules import (
    QualityPolicy,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    log_binomial_cdf,
)
from tests.llm.corpus import (
    Doc,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    prose,
    split_words,
)

CUTOFFS = (0.05, 0.1, 0.2, 0.3, 0.5)
SYMBOL_RULES = [QualityRule("symbols", "n_symbols", "n_words", CUTOFFS)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def binomial_cdf(k, n, rate):
    return sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))


def measured_by_loops(doc):
    words = split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((doc.text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeats) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeats),
        failed,
    )


def test_only_base_rules_apply_without_labels(spark):
    passage = prose("half", 13)
    texts = [
        "a b\n \n \na b\na b \n\na b\r\n<#> a b c a b c",
        prose(1, 49),
        prose(1, 50) + " ###" * 2,
        f"{passage} {prose(2, 26)} {passage}",
        f"{passage} {prose(2, 25)} {passage}",
    ]
    docs = [Doc(*row) for row in enumerate(texts)] + make_edge_case_docs()
    rows = evaluate_quality(documents(spark, docs), labels(spark, [])).collect()
    assert Counter(row[:7] for row in rows) == Counter(map(measured_by_loops, docs))
    assert all(row.kept != row.base_failed and row.guarantee == "none" for row in rows)


@pytest.mark.parametrize("k, n", [(0, 1), (0, 300), (7, 40), (180, 10_000)])
def test_log_binomial_cdf_matches_exact_value(spark, k, n):
    (actual,) = (
        spark.range(1).select(log_binomial_cdf(F.lit(k), F.lit(n), 0.125)).first()
    )
    exact = binomial_cdf(k, n, Fraction(1, 8))
    assert actual == pytest.approx(
        math.log(exact.numerator) - math.log(exact.denominator)
    )


@pytest.mark.parametrize("borrow", [True, False])
def test_calibration_selects_strictest_valid_cutoff_per_stratum(spark, borrow):
    symbols = {
        "prose": [0] * 147 + [8] * 3,
        "code": [4] * 100 + [20] * 45 + [25] * 5,
        None: [10] * 142 + [30] * 8,
        "tiny": [0, 45],
    }
    rows = [(source, count) for source, counts in symbols.items() for count in counts]
    docs = [
        Doc(n, prose(n, 100) + "#" * count, source)
        for n, (source, count) in enumerate(rows)
    ]
    ambiguous = [Doc(9000 + n, prose(n, 100) + "#" * 90, "prose") for n in range(30)]
    label_rows = [(doc.doc_id, 1) for doc in docs + ambiguous] + [
        (doc.doc_id, 0) for doc in ambiguous
    ]
    policy = QualityPolicy(
        max_false_rejection=0.1, borrow_cutoffs=borrow, rules=SYMBOL_RULES
    )
    docs_df = documents(spark, docs + ambiguous + docs[-1:] * 200)
    verdicts = evaluate_quality(
        docs_df, labels(spark, label_rows + [(None, 1), (0, None)]), policy
    ).collect()

    def select_cutoff(counts):
        n_rejected = {
            cutoff: sum(count / 100 > cutoff for count in counts) for cutoff in CUTOFFS
        }
        return min(
            c
            for c in CUTOFFS
            if binomial_cdf(n_rejected[c], len(counts), 0.1) <= 0.1 / 4
        )

    cutoff_by_source = {
        source: select_cutoff(symbols[source]) for source in symbols if source != "tiny"
    }
    assert cutoff_by_source == {"prose": 0.05, "code": 0.2, None: 0.3}
    cutoff_by_source["tiny"] = (
        select_cutoff([count for _, count in rows]) if borrow else None
    )
    source_by_id = {doc.doc_id: doc.source for doc in docs + ambiguous}
    for row in verdicts:
        source = source_by_id[row.doc_id]
        assert row.cutoffs.get("symbols") == cutoff_by_source[source]
        assert row.kept == (row.n_symbols / 100 <= (cutoff_by_source[source] or 1))
        assert row.guarantee == (
            "stratum" if source != "tiny" else "corpus" if borrow else "none"
        )


def test_drops_low_quality_rows_and_preserves_columns(spark):
    docs = [Doc(n, prose(n, 60)) for n in range(400)]
    bad_docs = [
        Doc(1, prose(1, 60).upper()),
        Doc(None, prose(2, 60).replace(" ", " | ")),
        Doc(2, "a"),
    ]
    input_df = documents(spark, docs + bad_docs + [Doc(None, prose(3, 60), None)])
    filtered_df = drop_low_quality(
        input_df, labels(spark, [(n, 1) for n in range(3, 400)])
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(400), None]
    )
    assert_columns_preserved(filtered_df, input_df)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        evaluate_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    )
