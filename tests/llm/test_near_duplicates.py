import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from swayline.llm import near_duplicates
from swayline.llm.components import connected_components
from swayline.llm.minhash import SimilarityConfig
from swayline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from swayline.operators import lookup
from tests.helpers import row_multiset
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_docs,
    prose,
    split_words,
)


def brute_force_duplicate_groups(docs, length, percent):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
        } - {()}

    shingles = [get_shingles(doc.text) for doc in docs]
    groups = [{i} for i in range(len(docs))]
    valid_indices = [
        i for i, doc in enumerate(docs) if shingles[i] and doc.doc_id is not None
    ]
    for a, b in combinations(valid_indices, 2):
        if 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    min_ids = [min(docs[i].doc_id for i in group) for group in groups]
    return Counter(
        (d.doc_id, len(s), c, d.doc_id == c) for d, s, c in zip(docs, shingles, min_ids)
    )


def make_near_duplicate_corpus():
    """Build a cluster of one text's variants, a chain of cumulative edits and boilerplate pages."""
    rng = random.Random(0)
    base_text = prose("centre", 120)
    texts = [base_text] * 40 + [base_text.upper(), base_text.replace(" ", "\n\t")]
    for _ in range(120):
        texts.append(
            replace_words(base_text, rng.sample(range(0, 120, 6), rng.randint(1, 7)))
        )
    texts += [
        replace_words(base_text, range(2, stop, 4), "chain")
        for stop in range(3, 120, 8)
    ]
    texts += [f"{prose('frame', 60)} {prose(n, n % 14)}" for n in range(40)]
    texts += [prose(n, 40) for n in range(100, 130)]
    rng.shuffle(texts)
    return [
        Doc(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_docs()


@pytest.mark.parametrize(
    "length, percent, tile_values, broadcast_bytes, few_slices",
    [(3, 85, 2000, 2**24, 1000), (3, 85, 2000, 2**24, 1), (5, 80, 2**17, -1, 0)],
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, length, percent, tile_values, broadcast_bytes, few_slices
):
    monkeypatch.setattr(near_duplicates, "FEW_SLICES", few_slices)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    docs = make_near_duplicate_corpus()
    config = SimilarityConfig(length, percent / 100)
    groups_df = group_near_duplicates(documents(spark, docs), config, tile_values)
    assert row_multiset(groups_df) == brute_force_duplicate_groups(
        docs, length, percent
    )


def test_prunes_boilerplate_candidates_without_losing_matches(spark, monkeypatch):
    template = prose("frame", 100)
    texts = [f"{template} {prose(n, 14 + n % 12)}" for n in range(300)]
    texts += [f"{template} {prose(-n, n)}" for n in (9, 10, 11, 12)] + [
        replace_words(texts[11], [124])
    ]
    docs = [Doc(*row) for row in enumerate(texts)]
    row_counts = []
    original_prune = near_duplicates._InvertedIndexJoin._worthwhile

    def prune_and_count(join, probes_df):
        pruned_df = original_prune(join, probes_df)
        row_counts.extend(
            join._visiting_tiles(df).count() for df in (probes_df, pruned_df)
        )
        return pruned_df

    monkeypatch.setattr(
        near_duplicates._InvertedIndexJoin, "_worthwhile", prune_and_count
    )
    groups_df = group_near_duplicates(documents(spark, docs), tile_values=2000)
    assert row_multiset(groups_df) == brute_force_duplicate_groups(docs, 5, 80)
    count_before, count_after = row_counts
    assert count_after < count_before / 5


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(n_words, seed):
        return " ".join(split_words(prose(seed, 104))[:n_words])

    pairs = [
        (2, make_text(104, 1)),
        (1, make_text(84, 1)),
        (4, make_text(104, 2)),
        (3, make_text(83, 2)),
    ]
    duplicate_ids = [
        (5, make_text(104, 3)),
        (5, make_text(104, 3)),
        (5, make_text(103, 3)),
        (6, "x"),
        (6, "x"),
    ]
    unmatched = [(None, "x"), (7, ""), (8, ""), (9, None)]
    input_df = documents(
        spark, [Doc(*row) for row in pairs + duplicate_ids + unmatched]
    )
    deduped_df = drop_near_duplicates(input_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, 6, None, 7, 8, 9]
    )
    assert_columns_preserved(deduped_df, input_df)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_min_collisions_is_derived_from_miss_rate():
    assert (
        SimilarityConfig(
            threshold=0.5, coordinates=10, miss_rate=11 / 1024
        ).min_collisions
        == 2
    )
    assert SimilarityConfig(threshold=1).prefix_length == 1
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(threshold=0.05)


def test_chain_and_star_graphs_each_form_one_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    chain_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    star_df = spark.range(1000, 6000).select("id", F.lit(9999))
    root_counts_df = (
        connected_components(chain_df.union(star_df)).groupBy("root").count()
    )
    assert dict(root_counts_df.collect()) == {0: 199, 1000: 5000}
