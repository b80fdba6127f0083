from collections import Counter, defaultdict

import pytest

from swayline.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.helpers import row_multiset
from tests.llm.corpus import (
    Doc,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    split_words,
)


def make_sized_docs(**words_by_source):
    sources = [
        source for source, words in words_by_source.items() for _ in range(words // 10)
    ]
    return [Doc(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def collect_targets(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = documents(spark, make_sized_docs(a=100, b=1000, c=400, d=500))
    plan_df = plan_mix(docs_df, named_weights({"a": 3, "b": 1, "c": 2}), [1.0, 9.0])
    assert collect_targets(plan_df.filter("budget = 1")) == {
        "a": 200,
        "b": 1000,
        "c": 800,
        "d": 0,
    }
    assert collect_targets(plan_df.filter("budget = 9")) == {
        "a": 200,
        "b": 2000,
        "c": 800,
        "d": 0,
    }


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = [None, "\U0001f600", "\uff5e", "a", "B"]
    docs_df = documents(spark, [Doc(1, "word " * 100, source) for source in sources])
    targets = collect_targets(plan_mix(docs_df, cyclic_weights([3, 1, 2]), [0.2]))
    assert targets == pytest.approx(dict(zip(reversed(sources), [30, 10, 20, 30, 10])))


def test_mixes_are_nested_and_meet_targets_within_half_a_document(spark):
    docs = [
        Doc(n, "w " * (n % 4 + 1), "hot" if n % 10 else f"s{n % 7}")
        for n in range(20_000)
    ]
    weights = named_weights({"hot": 50}, default=1)
    budgets = [0.0, 0.13, 0.7, 1.37]
    rows = (
        plan_mix(documents(spark, docs), weights, budgets).orderBy("budget").collect()
    )

    sampled_words = Counter()
    copies_by_doc = defaultdict(list)
    for row in rows:
        sampled_words[row.source, row.budget, row.target] += row.taken
        copies_by_doc[row.doc_id].append(row.copies)
    assert all(
        abs(words - target) <= 2 for (_, _, target), words in sampled_words.items()
    )
    for copies in copies_by_doc.values():
        assert len(copies) == 4 and copies == sorted(copies) and copies[-1] <= 2

    rerun_df = plan_mix(documents(spark, docs[::-1], parts=1), weights, [0.7])
    assert row_multiset(rerun_df) == Counter(
        tuple(row) for row in rows if row.budget == 0.7
    )
    assert row_multiset(
        plan_mix(documents(spark, docs), weights, [0.7], seed=1)
    ) != row_multiset(rerun_df)


def test_mix_matches_planned_copy_counts_for_edge_cases(spark):
    input_df = documents(spark, make_edge_case_docs() + make_sized_docs(a=200))
    weights = cyclic_weights([3, 1, 2])
    plan = plan_mix(input_df, weights, [1.5]).collect()
    sizes = Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in input_df.collect()
    )
    assert Counter((row.doc_id, row["size"]) for row in plan) == sizes

    mixed_df = mix_sources(input_df, weights, 1.5)
    expected = Counter(
        (row.doc_id, epoch + 1) for row in plan for epoch in range(row.copies)
    )
    assert row_multiset(mixed_df.select("doc_id", "epoch")) == expected
    assert_columns_preserved(mixed_df, input_df)
    assert mix_sources(mixed_df, weights).columns == mixed_df.columns


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).collect() == []
