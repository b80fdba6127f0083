"""The holdout set: people excluded from all model training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_SUFFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    """Return whether a row belongs to the holdout set.

    The split is by person to avoid leakage, as a person's adjacent windows are highly correlated.
    """
    return F.right("pid", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
