"""Gibbs updates for table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables t serving each dish to
its c customers (Chen, Du and Buntine, 2011). Given one auxiliary Gamma variable per restaurant and
the parent's probability of the dish, the table counts are independent, with P(t) proportional to
S(c, t) * x ** t, where S is the generalised Stirling number and x is the product of those two
factors. All dishes in all restaurants can therefore be resampled in parallel.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

MAX_EXACT_CUSTOMERS = 256
# Candidate values for the strength parameter, with a uniform prior.
STRENGTH_GRID = 2.0 ** np.arange(-3, 15)


def sample_new_table_weights(
    tables: np.ndarray | int,
    discount: float,
    strength: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample each restaurant's factor of x, given its total table count.

    The factor's expected value is the weight of a new table.
    """
    return discount * random.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
    exact_customers: int = MAX_EXACT_CUSTOMERS,
) -> np.ndarray:
    """Sample each dish's table count given its weight x.

    Stirling numbers take quadratic time to compute, so counts above `exact_customers` use a
    binomial approximation with the saddle-point mean and variance.
    """
    weights = np.maximum(weights, 1e-30)
    tables = np.minimum(customers, 1)
    multi_customer_idx = np.flatnonzero(customers > 1)
    sort_keys = customers[multi_customer_idx].astype(
        np.min_scalar_type(customers.max(initial=0))
    )
    order = multi_customer_idx[np.argsort(sort_keys, kind="stable")]
    # Group dishes into power-of-two buckets by customer count and sample each bucket as a batch.
    widths = np.minimum(
        2 ** np.arange(exact_customers.bit_length() + 1), exact_customers
    )
    *buckets, large_idx = np.split(
        order, np.searchsorted(customers[order], widths, side="right")
    )
    log_stirling = _log_stirling(discount, exact_customers)
    for width, dishes in zip(widths, buckets):
        if len(dishes):
            log_odds = log_stirling[:width].take(customers[dishes] - 1, axis=1)
            log_odds += np.outer(np.arange(width), np.log(weights[dishes]))
            tables[dishes] = 1 + draw_index(log_odds.T, random)
    tables[large_idx] = _sample_approx_table_counts(
        customers[large_idx], weights[large_idx], discount, random
    )
    return tables


def draw_index(log_odds: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Sample an index along the last axis from unnormalised log probabilities."""
    cum_weights = np.exp(log_odds - log_odds.max(axis=-1, keepdims=True)).cumsum(
        axis=-1
    )
    total = cum_weights[..., -1:]
    return (cum_weights < total * random.random(total.shape)).sum(axis=-1)


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return each `STRENGTH_GRID` value's log likelihood for these restaurants, up to a constant."""
    return _sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - _sum_log_rising_factorials(STRENGTH_GRID, customers)


@lru_cache(maxsize=4)
def _log_stirling(discount: float, customers: int) -> np.ndarray:
    """Build a lookup table with log S(c, t) at [t - 1, c - 1]. Entries with t > c are -inf."""
    table = np.full((customers, customers), -np.inf)
    table[:1, :1] = 0
    for n_seated in range(1, customers):
        previous = table[:n_seated, n_seated - 1]
        log_existing = previous + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_new = np.append(-np.inf, previous)
        table[: n_seated + 1, n_seated] = np.logaddexp(
            np.append(log_existing, -np.inf), log_new
        )
    return table


def _sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the log rising factorials over `lengths` for each base."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    return (
        log_gamma(bases[:, None] + unique_lengths) - log_gamma(bases)[:, None]
    ) @ counts


def _sample_approx_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial matched to the saddle-point mean and variance.

    The saddle point s solves c - 1 = x * (1 - s) * s ** (d - 1) and is found by bisection on its
    logit.
    """
    low = np.full(len(customers), -600.0)
    high = np.full(len(customers), 30.0)
    for _ in range(48):
        mid = (low + high) / 2
        s = 1 / (1 + np.exp(-mid))
        too_low = weights * (1 - s) * s ** (discount - 1) > customers - 1
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    mean = weights / discount * (1 - s**discount)
    mean_minus_var = weights * s**discount * (1 - s) / (s + (1 - discount) * (1 - s))
    trials = np.clip(
        np.rint(mean**2 / np.maximum(mean_minus_var, 1e-200)), np.ceil(mean), 1e15
    )
    return np.minimum(
        1 + random.binomial(trials.astype(np.int64), mean / trials), customers
    )
