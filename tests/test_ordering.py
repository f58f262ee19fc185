"""Tests that ordering operators match plain window functions regardless of range partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starprep.operators import ordering
from starprep.operators.changes import build_scd2_history
from starprep.operators.ordering import RunningAggregate
from tests.support import rows_of

WINDOW_FRAMES = {
    "through": (Window.unboundedPreceding, 0),
    "before": (Window.unboundedPreceding, -1),
    "from": (0, Window.unboundedFollowing),
    "after": (1, Window.unboundedFollowing),
    "all": (Window.unboundedPreceding, Window.unboundedFollowing),
}


def make_skewed_df(session, num_partitions: int = 5):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}", 'é"\\']),
            rng.choice([None, 1, 1, 1, rng.randrange(-50, 50)]),
            row_id,
            rng.choice([None, None, None, rng.randrange(-9, 9)]),
        )
        for row_id in range(400)
    ]
    return session.createDataFrame(
        rows, "g string, t int, id long, v long"
    ).repartition(num_partitions)


@pytest.mark.parametrize("by", [[], ["g"]], ids=["ungrouped", "grouped"])
def test_running_aggregates_match_window_functions(session, by):
    df = make_skewed_df(session)
    window = Window.partitionBy(*by).orderBy("t", "id")
    specs = {
        f"{aggregate}_{frame}": RunningAggregate(aggregate, "v", frame)
        for aggregate in ("sum", "min", "max")
        for frame in WINDOW_FRAMES
    }
    expected = {
        name: getattr(F, spec.aggregate)("v").over(
            window.rowsBetween(*WINDOW_FRAMES[spec.span])
        )
        for name, spec in specs.items()
    }
    result_df = ordering.with_running_aggregates(df, specs, ["t", "id"], by)
    assert rows_of(result_df) == rows_of(df.withColumns(expected))


def test_sampled_ranges_split_skewed_group(strained):
    df = make_skewed_df(strained)
    bounds = ordering.sample_range_bounds(df, ["t", "id"], ["g"])
    max_range_size = (
        bounds.number(df).groupBy("_range", "g").count().agg(F.max("count")).first()[0]
    )
    assert max_range_size < df.filter("g = 'hot'").count() / 3


def test_only_large_groups_are_range_partitioned(spark):
    df = spark.range(600_000).withColumn("small", F.col("id") % 5_000)
    assert ordering.sample_range_bounds(df, ["id"], ["small"]) is None
    skewed_df = df.withColumn(
        "g", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("small"))
    )
    ranged_df = ordering.sample_range_bounds(skewed_df, ["id"], ["g"]).number(skewed_df)
    assert rows_of(ranged_df.filter("_range > 0").select("g").distinct()) == [(-1,)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_positions_do_not_depend_on_partitioning(strained, partitions):
    rows = ordering.sort_nulls_last(
        make_skewed_df(strained, partitions), "t", ["id"]
    ).collect()
    rows.sort(key=lambda row: (row.t is None, row.t or 0, row.id))
    assert [row.position for row in rows] == list(range(400))


def test_forward_and_backward_fill_propagate_across_all_null_ranges(strained):
    df = strained.range(300).withColumn(
        "v", F.when(F.col("id").isin(10, 250), F.col("id") * 2)
    )
    forward = rows_of(ordering.fill_forward(df, "v", ["id"], source="donor"))
    backward = rows_of(ordering.fill_backward(df, "v", ["id"]))
    expected = [(None, None)] * 10 + [(20, 10)] * 240 + [(500, 250)] * 50
    assert [row[1:] for row in forward] == expected
    assert [row[1] for row in backward] == [20] * 11 + [500] * 240 + [None] * 49


def test_scd2_creates_new_version_when_value_reverts(strained):
    price = F.when(F.col("id").between(100, 199), 2.0).otherwise(1.0)
    df = strained.range(300).withColumns(
        {"k": F.lit("A"), "t": F.col("id"), "p": price}
    )
    assert rows_of(build_scd2_history(df, "k", "p", "t", "id")) == [
        ("A", 1, 1.0, None, 0, 100, 100),
        ("A", 2, 2.0, 1.0, 100, 200, 100),
        ("A", 3, 1.0, 2.0, 200, None, 100),
    ]
