"""Deterministic train/test split of listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprep.listings.schema import ID
from starprep.operators.sampling import sample_predicate

HOLDOUT_FRACTION = 0.2
SEED = 42


def held_out(is_labelled: Column, target: str | Column) -> Column:
    """Flag about 20% of labelled listings as holdout. Assignments are stable as the data grows."""
    is_sampled = sample_predicate(HOLDOUT_FRACTION, SEED, F.lit(target), ID)
    return F.coalesce(is_labelled, F.lit(False)) & is_sampled
