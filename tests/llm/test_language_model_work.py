"""Test that the language model looks up words once and its array helpers match plain loops."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swayline.llm import language_model, seating, shards
from swayline.llm.shards import (
    unpack_hashes,
    meet,
    pack,
    find_hash_indices,
    dense_rank_hashes,
    sort_hashes,
)
from tests.llm.corpus import Doc, documents

HASHES = st.lists(
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


def test_extra_sweeps_do_not_reshuffle_word_hashes(spark, monkeypatch):
    df = documents(spark, [Doc(n, f"w{n % 7} w{n % 5} w{n % 3}") for n in range(100)])
    shuffled_bytes = []

    def record_shuffled_bytes(left, right, *args, **kwargs):
        for side in (left, right):
            for column in {"keys", "vocabulary"} & set(side.columns):
                shuffled_bytes[-1] += side.agg(F.sum(F.octet_length(column))).first()[0]
        return meet(left, right, *args, **kwargs)

    for module in (language_model, shards):
        monkeypatch.setattr(module, "meet", record_shuffled_bytes)
    for burn_in in (0, 1):
        shuffled_bytes.append(0)
        language_model.train_language_model(
            df, burn_in=burn_in, samples=1, shard_text_bytes=400
        )
    assert shuffled_bytes[0] == shuffled_bytes[1] > 0


def test_table_count_sampling_is_batched_and_matches_sequential_sampling(monkeypatch):
    customers = np.arange(seating.MAX_EXACT_CUSTOMERS + 1)
    weights = np.geomspace(50, 0.5, len(customers))
    rng = np.random.default_rng(0)
    sequential = [
        seating.sample_table_counts(customers[[n]], weights[[n]], 0.8, rng)[0]
        for n in customers
    ]
    draw_sizes, draw_index = [], seating.draw_index

    def record_draw(log_odds, generator):
        draw_sizes.append(len(log_odds))
        return draw_index(log_odds, generator)

    monkeypatch.setattr(seating, "draw_index", record_draw)
    batched = seating.sample_table_counts(
        customers[::-1], weights[::-1], 0.8, np.random.default_rng(0)
    )
    assert batched[::-1].tolist() == sequential
    assert len(draw_sizes) == 8


@settings(deadline=None)
@given(HASHES)
def test_hashes_are_sorted_and_ranked_on_all_64_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(values)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert dense_rank_hashes(hashes).tolist() == list(
        map(sorted(set(values)).index, values)
    )


@settings(deadline=None)
@given(HASHES, HASHES)
def test_hash_lookup_finds_only_known_hashes(known_hashes, other_hashes):
    keys = sorted(set(known_hashes))
    queries = other_hashes + known_hashes
    indices = find_hash_indices(np.array(keys, np.uint64), np.array(queries, np.uint64))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in queries
    ]


@settings(deadline=None)
@given(HASHES, st.sampled_from([6, 8]))
def test_packed_hashes_preserve_low_bytes(values, width):
    packed = pack(np.array(values, np.uint64), [len(values)], width)
    assert unpack_hashes(packed, width).tolist() == [
        value % 256**width for value in values
    ]
