import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swayline.llm.language_model import train_language_model
from swayline.llm.seating import (
    STRENGTH_GRID,
    sample_table_counts,
    strength_log_likelihoods,
)
from swayline.llm.shards import counts_in, pack
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    documents,
    make_edge_case_docs,
    split_words,
)


def markov_text(seed):
    """Generate text from a Markov chain over 200 words, each with three possible successors."""
    rng = random.Random(seed)
    states = [rng.randrange(200)]
    for _ in range(80):
        states.append((states[-1] * 7 + rng.randrange(3)) % 200)
    return " ".join(f"w{state}" for state in states)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_packed_counts_round_trip_per_group(groups):
    packed = pack(np.array(sum(groups, []), np.int64), list(map(len, groups)))
    assert [counts_in(packed[n : n + 1]).tolist() for n in range(len(groups))] == groups


def test_sampled_table_counts_match_exact_distribution():
    customers, weight, discount = 5, 1.5, 0.6
    exact = np.zeros(customers + 1)
    for new_table_flags in product([False, True], repeat=customers - 1):
        tables, mass = 1, 1.0
        for seated, is_new in enumerate(new_table_flags, start=1):
            mass *= weight if is_new else seated - discount * tables
            tables += is_new
        exact[tables] += mass

    ones = np.ones(100_000, np.int64)
    draws = sample_table_counts(
        ones * customers, ones * weight, discount, np.random.default_rng(0)
    )
    assert np.bincount(draws) / len(ones) == pytest.approx(
        exact / exact.sum(), abs=0.006
    )


@pytest.mark.parametrize("weight", [1e-6, 0.5, 20, 300, 1e5])
def test_approximate_sampling_is_close_to_exact_for_large_counts(weight):
    customers = np.full(4000, 300)
    weights = np.full(4000, weight)
    exact = sample_table_counts(
        customers, weights, 0.8, np.random.default_rng(1), exact_customers=300
    )
    approximate = sample_table_counts(customers, weights, 0.8, np.random.default_rng(2))
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.04)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.05)


def test_log_likelihood_peaks_at_true_strength():
    rng = np.random.default_rng(0)
    tables = np.ones(500, np.int64)
    for seated in range(1, 200):
        tables += rng.random(500) < (16 + 0.5 * tables) / (16 + seated)
    assert (
        STRENGTH_GRID[strength_log_likelihoods(np.full(500, 200), tables, 0.5).argmax()]
        == 16
    )


def test_scores_match_manual_calculation_for_deterministic_seating(spark):
    model = train_language_model(
        documents(spark, [Doc(1, "a b")]), 0.5, burn_in=0, samples=1
    )
    scored_df = model.score(
        documents(spark, [Doc(1, "A  b"), Doc(2, "c"), Doc(3, None)])
    )

    p_unknown = (1 + 3 * 0.5) / 4 / (1 + 3)
    p_known = 0.5 / (1 + 3) + p_unknown
    p_bigram = (0.5 + 1.5 * p_known) / 2
    backoff = 1.5 / 2
    expected = [p_bigram**3, backoff * p_unknown * p_known, backoff * p_known]
    assert [10**row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-6
    )


def test_probabilities_sum_to_one_across_shards(spark):
    rng = random.Random(0)
    docs = [Doc(n, " ".join(rng.choices("aaaabbc", k=n % 9))) for n in range(600)]
    train_df = documents(spark, docs)
    model = train_language_model(train_df, burn_in=1, samples=2, shard_text_bytes=2000)
    texts = [
        "",
        "?",
        "? ?",
        *(f"{word} ?" for word in "abc"),
        *(f"? {word} ?" for word in "abc"),
    ]
    rows = model.score(
        documents(spark, [Doc(*row) for row in enumerate(texts)])
    ).collect()
    p = {texts[row.doc_id]: 10**row.score for row in rows}

    # After an unknown word the model backs off fully to the parent, so common factors cancel.
    shards = model.shards.filter("length = 1").toArrow()
    word_counts = Counter(word for doc in docs for word in [*doc.text.split(), ""])

    def parent_prob(word):
        def get_count(column):
            return counts_in(shards[column])[
                counts_in(shards["counts"]) == word_counts[word]
            ].sum()

        def sweep_prob(sweep):
            customers, tables = (
                get_count(f"{n}_{sweep.number}") for n in ("sent_up", "tables_up")
            )
            return sweep.parent_probability(customers - sweep.discount * tables)

        return np.mean(list(map(sweep_prob, model.samples)))

    p_start_unknown = p["?"] / parent_prob("")
    start_probs = [
        p[f"{w} ?"] / p[f"? {w} ?"] * p_start_unknown * parent_prob(w) for w in "abc"
    ]
    assert sum(map(parent_prob, ["", "?", *"abc"])) == pytest.approx(1, abs=1e-6)
    assert p[""] + p_start_unknown + sum(start_probs) == pytest.approx(1, abs=1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark):
    train_docs = [Doc(n, markov_text(n)) for n in range(300)] + make_edge_case_docs()
    held_out = markov_text("fresh")
    test_docs = [
        Doc(1000, held_out),
        Doc(1001, " ".join(sorted(held_out.split())) + " new"),
        *make_edge_case_docs(),
    ]
    model = train_language_model(
        documents(spark, train_docs), 0.8, 1, 1, shard_text_bytes=100_000
    )
    rows = model.score(documents(spark, test_docs)).collect()

    def tokenize(doc):
        return [*split_words(ascii_lower(doc.text)), None]

    counts = Counter(token for doc in train_docs for token in tokenize(doc))
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.train_tokens == counts.total()
    assert Counter((*row[:3], round(row.base_score, 4)) for row in rows) == Counter(
        (
            doc.doc_id,
            len(tokenize(doc)),
            sum(token in counts for token in tokenize(doc)),
            round(
                sum(
                    math.log10((counts[token] + 0.5) / total) for token in tokenize(doc)
                ),
                4,
            ),
        )
        for doc in test_docs
    )
    perplexity = {row.doc_id: row.perplexity for row in rows}
    assert perplexity[1000] < 4.5 and perplexity[1001] > 200


def test_empty_training_set_makes_all_words_unknown(spark):
    model = train_language_model(documents(spark, []), burn_in=0, samples=1)
    (row,) = model.score(documents(spark, [Doc(1, "a b")])).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)
    assert model.score(documents(spark, [])).collect() == []
