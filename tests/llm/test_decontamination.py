import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from swayline.llm import decontamination
from swayline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from swayline.operators import bloom
from tests.llm.corpus import (
    Doc,
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_docs,
    prose,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_leaks(text, items):
    def hash_tokens(passage):
        return np.array(
            [hash(token) for token in re.findall(r"\w+", (passage or "").lower())]
        )

    doc_tokens = hash_tokens(text)
    leaked_positions = set()
    for item_tokens in (hash_tokens(item) for _, item in items):
        ngram_size = min(len(item_tokens), 13)
        if 8 <= ngram_size <= len(doc_tokens):
            doc_ngrams, item_ngrams = (
                np.lib.stride_tricks.sliding_window_view(t, ngram_size)
                for t in (doc_tokens, item_tokens)
            )
            min_mismatches = (
                (doc_ngrams[:, None] != item_ngrams).sum(axis=2).min(axis=1)
            )
            for start in np.flatnonzero(
                min_mismatches <= (2 if ngram_size == 13 else 0)
            ):
                leaked_positions.update(range(start, start + ngram_size))
    return frozenset(leaked_positions)


@pytest.mark.parametrize(
    "filter_bits, stock_windows",
    [
        (bloom.SLOT_BITS, decontamination.STOCK_WINDOWS),
        (1, decontamination.STOCK_WINDOWS),
        (bloom.SLOT_BITS, 0),
    ],
)
def test_seed_search_matches_brute_force(
    spark, monkeypatch, filter_bits, stock_windows
):
    monkeypatch.setattr(bloom, "SLOT_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "STOCK_WINDOWS", stock_windows)
    rng = random.Random(0)
    exact, long, short, tiny = (prose(f"item {size}", size) for size in (13, 40, 9, 7))
    items = [
        (1, exact),
        (1, exact),
        (2, long),
        (None, short),
        (4, tiny),
        (5, ""),
        (6, None),
    ]
    excerpts = [
        replace_words(exact, positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    excerpts += [replace_words(long, rng.sample(range(40), n % 14)) for n in range(60)]
    excerpts += [
        short,
        replace_words(short, [8]),
        tiny,
        exact.upper().replace(" ", ",\n"),
        exact[:-30],
    ]
    texts = [
        f"{prose(n, rng.choice([0, 3, 244 + n % 16]))} {excerpt}"
        for n, excerpt in enumerate(excerpts)
    ]
    docs = [
        Doc(n, f"{text} {prose(-n, n % 3)}") for n, text in enumerate(texts)
    ] + make_edge_case_docs()

    rows = find_contamination(documents(spark, docs), benchmark(spark, items)).collect()
    actual = Counter()
    for row in rows:
        leaked_positions = frozenset(
            pos for leak in row.leaks for pos in range(leak.start, leak.end)
        )
        assert (row.contaminated, row.n_leaked_tokens) == (
            bool(leaked_positions),
            len(leaked_positions),
        )
        actual[row.doc_id, leaked_positions] += 1
    assert actual == Counter((d.doc_id, brute_force_leaks(d.text, items)) for d in docs)


def test_reports_leaked_item_ids_and_drops_only_contaminated_rows(spark):
    latin_text = prose("first", 20)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E0F)))
    benchmark_df = benchmark(spark, [(8, latin_text), (7, latin_text), (9, cjk_text)])
    rows = [
        (1, f"{latin_text} a b c d e {cjk_text}"),
        (1, prose(1, 40)),
        (None, latin_text),
        (None, "clean"),
    ]
    input_df = documents(spark, [Doc(*row) for row in rows])

    (leaks,) = (
        find_contamination(input_df, benchmark_df)
        .filter("doc_id = 1 AND contaminated")
        .first()[3:]
    )
    assert leaks == [(0, 20, [7]), (25, 40, [9])]
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(rows[1::2])
    assert_columns_preserved(clean_df, input_df)


def test_shared_instruction_attribution_is_independent_of_frequency_threshold(
    spark, monkeypatch
):
    instruction = prose("instruction", 11)
    items = [(n or None, f"{instruction} {prose(n, 12)}") for n in range(100)]
    texts = [
        items[0][1],
        items[70][1],
        replace_words(items[80][1], [3, 17]),
        instruction,
    ]
    texts += [
        f"{instruction} {prose('other', 9)}",
        replace_words(f"{instruction} a b c", [0]),
    ]
    input_df = documents(spark, [Doc(*row) for row in enumerate(texts)])

    def collect_leaks():
        result_df = find_contamination(input_df, benchmark(spark, items))
        return [row.leaks for row in result_df.orderBy("doc_id").collect()]

    expected = [[(0, 23, [])], [(0, 23, [70])], [(0, 23, [80])], [], [(0, 13, [1])], []]
    assert len(items) > decontamination.STOCK_WINDOWS and collect_leaks() == expected
    monkeypatch.setattr(decontamination, "STOCK_WINDOWS", 10_000)
    assert collect_leaks() == expected


def test_handles_empty_corpus_or_benchmark(spark):
    text = prose(1, 20)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [Doc(1, text)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=["111111"])
