from collections import Counter

import numpy as np
import pytest

from swayline.llm.language_id import learn_languages
from tests.llm.corpus import Doc, documents, make_edge_case_docs, prose

# Synthetic languages with different letter frequencies.
LETTERS = {"aa": "aaaeeibdklmnrst", "oo": "ooouuibdklmnrst", "ru": "аеодк"}


def samples(seeds):
    return [
        Doc(10 * n + lang_index, prose((lang, n), 25, letters), lang=lang)
        for n in seeds
        for lang_index, (lang, letters) in enumerate(LETTERS.items())
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_languages(documents(spark, samples(range(40))))


def test_identifies_language_of_held_out_documents(spark, profiles):
    held_out = samples(range(100, 150))
    unlabelled = [doc._replace(lang="wrong", text=doc.text.upper()) for doc in held_out]
    predictions = profiles.identify(documents(spark, unlabelled)).collect()
    assert {row[:2] for row in predictions} == {
        (doc.doc_id, doc.lang) for doc in held_out
    }


def test_score_approximates_trigram_cosine_similarity(spark):
    def get_trigrams(text):
        padded = f" {text.lower().replace('.', '')} "
        return {padded[i : i + 3] for i in range(len(padded) - 2)}

    train_text = prose("known", 60)
    texts = [
        train_text,
        f"{train_text[:150]} {prose(1, 30)}",
        prose(2, 60, "cfghjpqvwxyz"),
    ]
    profile = learn_languages(documents(spark, [Doc(0, train_text)]))
    test_df = documents(spark, [Doc(*row) for row in enumerate(texts)])
    predictions = sorted(profile.identify(test_df).collect())
    reference = get_trigrams(train_text)
    exact = [
        len(reference & t) / (len(reference) * len(t)) ** 0.5
        for t in map(get_trigrams, texts)
    ]
    assert [row.score for row in predictions] == pytest.approx(exact, abs=0.06)


def test_profiles_ignore_partitioning_and_rows_without_language_or_letters(
    spark, profiles
):
    invalid_docs = [
        Doc(1, "words", lang=None),
        Doc(2, "12 ?", lang="digits"),
        Doc(None, None),
    ]
    retrained = learn_languages(
        documents(spark, samples(range(40)) + invalid_docs, parts=1)
    )
    assert retrained.languages == sorted(LETTERS)
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs = [*make_edge_case_docs(), Doc(1, "12 \u0301 ²_"), Doc(2, "7a")]
    rows = profiles.identify(documents(spark, docs)).collect()
    assert Counter((row.doc_id, row.lang_pred != "und") for row in rows) == Counter(
        (doc.doc_id, any(map(str.isalpha, doc.text or ""))) for doc in docs
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_ties_resolve_to_first_language_in_sort_order(spark):
    df = documents(spark, [Doc(1, "same", lang="b"), Doc(2, "same", lang="a")])
    assert {row.lang_pred for row in learn_languages(df).identify(df).collect()} == {
        "a"
    }


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = learn_languages(documents(spark, []))
    assert empty_model.identify(documents(spark, [Doc(1, "words")])).collect() == [
        (1, "und", 0.0)
    ]
    assert empty_model.identify(documents(spark, [])).collect() == []
