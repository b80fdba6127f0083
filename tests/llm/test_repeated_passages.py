import random
from collections import Counter

import pytest

from swayline.llm.repeated_passages import (
    DIFFERENCE_COVERS,
    cut_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    Doc,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
    prose,
    split_words,
)


def brute_force_passage_removal(docs, length):
    def get_ngrams(doc):
        words = split_words(doc.text) if doc.doc_id is not None else []
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    min_doc_ids = {}
    for doc in docs:
        for ngram in get_ngrams(doc):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc.doc_id), doc.doc_id)
    expected = Counter()
    for doc in docs:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc))
            if min_doc_ids[ngram] < doc.doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        words = split_words(doc.text)
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc.doc_id, len(words), len(removed_indices), remaining_words] += 1
    return expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length, parts", [(50, 5), (50, 1), (11, 3), (1, 2)])
def test_passage_removal_matches_brute_force(spark, length, parts):
    rng, texts = random.Random(length), []
    for offset in range(64):
        passage = prose(f"passage {offset}", length - (offset % 8 == 7))
        texts += [
            f"{prose(offset, offset)} {passage}",
            f"{passage}\n{prose(-offset, 3)}",
        ]
    shared_words = split_words(prose("hot", 2 * length))
    texts += [
        " ".join(shared_words[rng.randrange(length) :][: length + 5]) for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    texts.append(" ".join([prose("own", length + 3)] * 2))
    rng.shuffle(texts)
    docs = [
        Doc(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_docs()

    rows = find_repeated_passages(documents(spark, docs, parts), length).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )
    assert actual == brute_force_passage_removal(docs, length)


def test_removal_preserves_whitespace_and_drops_only_emptied_rows(spark):
    texts = [" a b c ", "x\ty\na b c\n\nz  z\n", "a\nb c", "A b c", "", None]
    input_df = documents(
        spark, [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    deduped_df = cut_repeated_passages(input_df, 3)
    assert {row.doc_id: (row.text, row.n_chars) for row in deduped_df.collect()} == {
        0: (" a b c ", 7),
        1: ("x\ty\nz  z\n", 9),
        3: ("A b c", 5),
        4: ("", 0),
        5: (None, None),
    }
    assert_columns_preserved(deduped_df, input_df)


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
