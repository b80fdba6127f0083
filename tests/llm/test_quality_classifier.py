from collections import Counter

import numpy as np
import pytest

from swayline.llm.quality_classifier import train_quality_classifier
from swayline.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model
from tests.llm.corpus import Doc, documents, make_edge_case_docs, prose, split_words

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words[:5] + words[5:6] * len(words)),
)


def make_quality_docs(doc_ids):
    """Generate documents, corrupting those whose ID is divisible by 5."""
    texts = ((n, prose(n, 60 + n % 90)) for n in doc_ids)
    return [
        Doc(n, text if n % 5 else TEXT_CORRUPTIONS[n % 4](split_words(text)))
        for n, text in texts
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.9])
    is_good = rng.random((50_000, 1)) < 0.7
    voted_good = is_good == (rng.random((len(is_good), 7)) < accuracies)
    votes = np.where(
        rng.random(voted_good.shape) < 0.2, ABSTAIN, np.where(voted_good, GOOD, BAD)
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.class_shares[1] == pytest.approx(0.7, abs=0.01)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.mean(axis=1) >= ABSTAIN
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean()


def test_classifier_trained_on_sample_rejects_held_out_low_quality_documents(spark):
    classifier = train_quality_classifier(
        documents(spark, make_quality_docs(range(600))), 25_000
    )
    rows = classifier.classify(
        documents(spark, make_quality_docs(range(1000, 1200)))
    ).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(range(1000, 1200, 5))
    assert classifier.accuracies["plain_words"] > classifier.accuracies["length"]


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = documents(spark, [Doc(n, prose(n, 20 + n)) for n in range(200)])
    assert all(
        row.kept
        for row in train_quality_classifier(clean_df).classify(clean_df).collect()
    )


def test_edge_cases_are_scored_and_blank_documents_score_zero(spark):
    docs_df = documents(spark, make_edge_case_docs())
    rows = train_quality_classifier(docs_df).classify(docs_df).collect()
    assert Counter((row.doc_id, 0 < row.score <= 1) for row in rows) == Counter(
        (doc.doc_id, bool(split_words(doc.text))) for doc in make_edge_case_docs()
    )


def test_empty_training_set_gives_neutral_score(spark):
    classifier = train_quality_classifier(documents(spark, []))
    assert classifier.classify(documents(spark, [Doc(1, "a b")])).collect() == [
        (1, 0.5, True)
    ]
    assert classifier.classify(documents(spark, [Doc(1, None)])).collect() == [
        (1, 0.0, False)
    ]
    assert classifier.classify(documents(spark, [])).collect() == []
