"""Declarative data quality expectations, evaluated in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A row-level condition with a maximum ``tolerated`` failure rate.

    Rows where the condition is null are skipped, so missing values do not also count as invalid.
    """

    name: str
    holds: Column
    tolerated: float = 0.0


def evaluate(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return the ``tested`` and ``failures`` counts and a ``passed`` flag per ``expectation``."""
    results = df.select(*[check.holds.alias(check.name) for check in expectations])
    counts = [
        F.struct(
            F.lit(check.name).alias("expectation"),
            F.count(check.name).alias("tested"),
            F.count_if(~F.col(check.name)).alias("failures"),
            F.lit(float(check.tolerated)).alias("tolerated_share"),
        )
        for check in expectations
    ]
    return (
        results.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("failure_share", F.try_divide("failures", "tested"))
        .withColumn("passed", F.zeroifnull("failure_share") <= F.col("tolerated_share"))
    )
