"""Primary and foreign key validation, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import any_of, all_not_null
from starprep.operators.joins import lookup

_MAX_EXAMPLES = 5


class KeyViolation(ValueError):
    """Raised when a table violates a primary or foreign key constraint."""


def check_primary_key(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return null (``missing``) and duplicate (``repeated``) keys with their ``records`` count.

    If ``order_by`` is set, also return its minimum and maximum for each key.
    """
    order_bounds = []
    if order_by:
        order_bounds = [
            F.min(order_by).alias(f"first_{order_by}"),
            F.max(order_by).alias(f"last_{order_by}"),
        ]
    violation = F.when(~all_not_null(*keys), "missing").when(
        F.count("*") > 1, "repeated"
    )
    return (
        df.groupBy(*keys)
        .agg(violation.alias("violation"), F.count("*").alias("records"), *order_bounds)
        .filter(all_not_null("violation"))
    )


def with_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``missing_<key>`` for each dimension: the foreign key if unmatched, otherwise null.

    ``dimensions`` maps each key column to the table that has it as its primary key.
    """
    for key, dimension in dimensions.items():
        members = dimension.select(key).withColumn("_found", F.lit(True))
        fact = (
            lookup(fact, members, [key], match_nulls=False)
            .withColumn(f"missing_{key}", F.when(F.col("_found").isNull(), F.col(key)))
            .drop("_found")
        )
    return fact


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name`` and ``missing_id`` for each orphaned foreign key in each fact row.

    Null foreign keys are not violations. All dimensions are checked in one scan of the fact table.
    """
    checked = with_orphan_keys(fact.select(*keep_cols, *dimensions), dimensions)
    return (
        checked.select(
            *keep_cols, *[F.col(f"missing_{key}").alias(key) for key in dimensions]
        )
        .filter(any_of(all_not_null(key) for key in dimensions))
        .unpivot(list(keep_cols), list(dimensions), "column_name", "missing_id")
        .filter(all_not_null("missing_id"))
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `KeyViolation` with a few example rows if ``violations`` is not empty."""
    # Sorting makes this a single pass; a plain limit would scan the partitions over several jobs.
    examples = violations.orderBy(*violations.columns).take(_MAX_EXAMPLES)
    if examples:
        raise KeyViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_primary_key(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise `KeyViolation` on null or duplicate ``keys``, naming ``table`` in the message."""
    require_no_violations(
        check_primary_key(df, keys), f"{table} has missing or repeated keys"
    )
