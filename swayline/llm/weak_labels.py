"""Estimate labeller reliability from agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = 0, 1, 2

# Vote pseudo-counts for the bad and good classes: labellers are assumed to be better than chance.
_PRIOR_VOTES = np.array([[1.5, 1.0, 0.5], [0.1, 1.0, 1.9]])
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Priors for the bad and good classes (`class_shares`), and `vote_rates[class, labeller, vote]`."""

    class_shares: np.ndarray
    vote_rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.vote_rates[1] / self.vote_rates[0])
        prior_log_odds = np.log(self.class_shares[1] / self.class_shares[0])
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        bad, good = self.class_shares[:, None, None] * self.vote_rates
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return correct / (correct + incorrect)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over the distinct vote `patterns`, weighted by `counts`.

    Items with no BAD votes are fixed to the good class. This prevents label switching, and keeps
    a corpus without bad items from being split into two classes.
    """
    n_bad_votes = (patterns == BAD).sum(axis=1)
    one_hot_votes = np.eye(3)[patterns]
    p_good = (n_bad_votes < 2).astype(float)
    for _ in range(_MAX_STEPS):
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", weights, one_hot_votes) + _PRIOR_VOTES[:, None, :]
        )
        class_counts = weights.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = np.where(n_bad_votes == 0, 1.0, model.posterior(patterns))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
