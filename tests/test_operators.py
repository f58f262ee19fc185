"""Tests for the generic operators against brute-force results, within and above the size limits."""

import random
import statistics
from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from starprep.operators import impute, keys, outliers, rows
from starprep.operators.components import connected_components
from starprep.operators.dimensions import (
    Dimension,
    Star,
    StarSpec,
    build_star_schema,
    find_new_members,
)
from starprep.operators.joins import lookup
from starprep.operators.neighbours import with_nearest
from starprep.operators.quantiles import exact_quantiles
from starprep.operators.rolling import rolling_median
from starprep.operators.spelling import fuzzy_match
from starprep.operators.trimming import trim_until_stable
from starprep.runtime import materialize
from tests.support import assert_same_rows, sort_rows, get_query_plan, rows_of, settings


def test_quantiles_are_exact_and_interpolated(session):
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(0, 6) * rng.choice([-1, 1]) for _ in range(500)],
        "narrow": [1e9 + rng.randrange(200) for _ in range(500)],
        "tied": [0.0, -0.0, 0.0, 7.0],
        None: [4.0],
    }
    data = [(g, v) for g, values in groups.items() for v in [*values, None]] + [
        ("none", None)
    ]
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 1]
    df = session.createDataFrame(data, "g string, v double")
    result_df = exact_quantiles(
        df, "v", ["g"], {f"p{i}": p for i, p in enumerate(probabilities)}
    )
    expected = [
        (g, len(v) + 1, len(v), *np.quantile(v, probabilities).tolist())
        for g, v in groups.items()
    ]
    assert_same_rows(rows_of(result_df), [*expected, ("none", 1, 0, *[None] * 6)])


@pytest.mark.parametrize("days", [1, 7, 90])
def test_rolling_medians_are_exact(spark, days):
    rng = random.Random(days)
    start = date(1969, 10, 1)
    data = [
        (g, start + timedelta(offset), rng.choice([50, offset, rng.randrange(999)]))
        for g in ("a", "a", "a", None)
        for offset in rng.choices(range(300), k=150)
    ]
    expected = []
    for g, day in {row[:2] for row in data}:
        window = [
            v for other, d, v in data if other == g and 0 <= (day - d).days < days
        ]
        daily_count = sum(row[:2] == (g, day) for row in data)
        expected.append(
            (g, day, daily_count, len(window), float(statistics.median(window)))
        )
    df = spark.createDataFrame(data, "g string, d date, v int")
    assert_same_rows(rows_of(rolling_median(df, "v", "d", ["g"], days)), expected)


@pytest.mark.parametrize("match_nulls", [True, False])
def test_lookup_does_not_drop_or_duplicate_rows(session, match_nulls):
    data = [(n, [1, 1, None, 2, 9][n % 5]) for n in range(50)]
    left_df = session.createDataFrame(data, "id int, k int")
    lookup_rows = [(1, "a"), (2, "b"), (None, "c")]
    lookup_df = materialize(session.createDataFrame(lookup_rows, "k long, v string"))
    values_by_key = {1: "a", 2: "b", None: "c" if match_nulls else None}
    expected = [(n, k, values_by_key.get(k)) for n, k in rows_of(left_df)]
    assert rows_of(lookup(left_df, lookup_df, ["k"], match_nulls)) == expected


def test_lookup_broadcasts_within_threshold_and_otherwise_salts_hot_keys(
    spark, strained
):
    def build_join(session):
        left_df = session.range(24_000).withColumn(
            "k", F.when(F.col("id") % 3 > 0, F.col("id"))
        )
        return lookup(left_df, materialize(session.range(24_000).toDF("k")), ["k"])

    assert "BroadcastHashJoin" in get_query_plan(build_join(spark))
    with settings(strained, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = build_join(strained)
        assert "Broadcast" not in get_query_plan(salted_df)
        assert (
            max(
                n
                for _, n in salted_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 3_500
        )


def test_table_of_unknown_size_is_not_broadcast(spark):
    lookup_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1, "a")]), "id long, v string"
    )
    assert "Broadcast" not in get_query_plan(lookup(spark.range(3), lookup_df, ["id"]))


def test_connected_components_handle_long_chains_and_hubs(session):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 200)
    chain = nodes[:120]
    hub = nodes[120:190]
    ring = nodes[190:198]
    pair = nodes[198:]
    edges = [(a, b, 0) for a, b in zip(chain, chain[1:])] + [
        (hub[0], n, 0) for n in hub[1:]
    ]
    edges += [(a, b, 1) for a, b in zip(ring, ring[1:] + ring[:1])] + [
        (*pair, 2),
        (*pair[::-1], 2),
    ]
    result_df = connected_components(
        session.createDataFrame(edges, "a long, b long, block int")
    )
    components = chain, hub, ring, pair
    assert rows_of(result_df) == sorted(
        (node, min(c), len(c)) for c in components for node in c
    )


def test_nearest_neighbours_are_exact_with_floating_point_ties(session):
    rng = random.Random(4)
    points = [("dense", rng.randrange(1500) / 10) for _ in range(2000)]
    points += [("same", 80.0)] * 30 + [("alone", 5.0), (None, 1.0), (None, 2.0)]
    points += [("far", float(pos)) for pos in range(40)] + [("far", 1e18)]
    rng.shuffle(points)
    data = [(key, g, pos, key * 2) for key, (g, pos) in enumerate(points)]
    df = session.createDataFrame(data, "id long, g string, x double, load long")
    actual = (
        with_nearest(df, "id", "x", "load", ["g"], 5)
        .select("id", "nearest.key")
        .collect()
    )

    def find_nearest(key, g, pos):
        ranked = sorted(
            (abs(pos - x), other) for other, h, x, _ in data if h == g and other != key
        )
        return [other for _, other in ranked[:5]]

    assert dict(actual) == {key: find_nearest(key, g, pos) for key, g, pos, _ in data}


def test_outlier_trimming_iterates_until_convergence(session):
    groups = {
        "tail": [*range(20), 45, 52, 60, 200, 1000, -300],
        "flat": [5] * 9 + [6],
        None: [1],
    }
    expected = []
    for g, values in groups.items():
        for iteration in range(1, 99):
            q1, q3 = np.quantile(values, [0.25, 0.75])
            removed = [
                v
                for v in values
                if not q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
            ]
            values = [v for v in values if v not in removed]
            expected += [(g, v, iteration) for v in removed]
        expected += [(g, v, None) for v in values]
    df = session.createDataFrame([row[:2] for row in expected], "g string, v long")
    assert rows_of(trim_until_stable(df, "v", ["g"])) == sort_rows(expected)


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(5)
    names = sorted(
        {"".join(rng.choices("abé🏠", k=rng.randrange(7))) for _ in range(200)}
    )
    texts_df = spark.createDataFrame([(name,) for name in names], "text string")
    known_df = spark.createDataFrame([(name,) for name in names[::9]], "known string")
    distances = [
        (text, name, edit_distance(text, name)) for text in names for name in names[::9]
    ]
    assert rows_of(fuzzy_match(texts_df, known_df, 2)) == [
        row for row in distances if row[2] <= 2
    ]


@pytest.mark.parametrize(
    ("null_keys", "without_city"), [("keep", "Agdal"), ("erase", None)]
)
def test_mode_imputation_breaks_ties_by_value_and_respects_null_keys(
    spark, null_keys, without_city
):
    data = [
        (1, "a", "y"),
        (2, "a", "x"),
        (3, "a", None),
        (4, "b", None),
        (5, None, "Agdal"),
    ]
    df = spark.createDataFrame(data, "id int, city string, district string")
    imputed_df = impute.impute_group_mode(
        df, "district", ["city"], "Unknown", null_keys=null_keys
    )
    assert [row[2] for row in rows_of(imputed_df)] == [
        "y",
        "x",
        "x",
        "Unknown",
        without_city,
    ]


def test_median_imputation_rounds_only_integer_columns_by_default(spark):
    data = [
        (1, "a", 2, 2.0),
        (2, "a", 3, 3.0),
        (3, "a", None, None),
        (4, "b", None, None),
    ]
    df = spark.createDataFrame(data, "id int, g string, whole long, real double")
    assert rows_of(impute.impute_group_median(df, ["whole", "real"], ["g"]))[2:] == [
        (3, "a", 2, 2.5),
        (4, "b", None, None),
    ]
    assert rows_of(impute.impute_rounded_median(df, "real", ["g"]))[2] == (
        3,
        "a",
        None,
        2.0,
    )


def test_integer_medians_from_reference_table_are_exact_beyond_double_precision(spark):
    reference_df = spark.createDataFrame(
        [("a", 2**63 - 1), ("a", 2**63 - 5)], "g string, v long"
    )
    missing_df = spark.createDataFrame([("a", None)], reference_df.schema)
    imputed_df = impute.impute_group_median(
        missing_df, ["v"], ["g"], stats_from=reference_df
    )
    assert rows_of(imputed_df) == [("a", 2**63 - 3)]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        enumerate([-1.0, 2.0, 3.0, 4.0, 7.5]), "id int, v double"
    )
    assert rows_of(outliers.iqr_outliers(df, ["v"], ["id"])) == [
        (4, "v", 7.5, -1.0, 7.0, "high")
    ]


def test_replacement_median_includes_values_over_limit(spark):
    data = [(1, "a", 2), (2, "a", 4), (3, "a", 15), (4, None, 15)]
    df = spark.createDataFrame(data, "id int, g string, v long")
    repaired_df = outliers.replace_over_limit(df, {"v": 10}, ["g"])
    assert [row[2:] for row in rows_of(repaired_df)] == [
        (2, 0),
        (4, 0),
        (4, 1),
        (None, 1),
    ]


def test_projection_raises_on_missing_columns(spark):
    with pytest.raises(rows.SchemaError, match="other"):
        rows.project(spark.range(1), spark.range(1).toDF("other").schema)


COLOUR = Dimension("dim_colour", "colour_id", ("colour",))
SALES = StarSpec("sales", "id", ("amount",), (COLOUR,))


@pytest.fixture(scope="module")
def sales(spark):
    data = [(1, 10, "red"), (2, 20, None), (3, 30, "blue"), (4, 40, "red")]
    return spark.createDataFrame(data, "id long, amount long, colour string")


def test_star_schema_round_trips_and_assigns_surrogate_keys_by_order_or_value(sales):
    star = build_star_schema(sales, SALES, "id")
    assert rows_of(star.flatten().drop("colour_id")) == rows_of(sales)
    assert rows_of(star.members[COLOUR]) == [(1, "red"), (2, None), (3, "blue")]
    assert rows_of(build_star_schema(sales, SALES).members[COLOUR]) == [
        (1, "blue"),
        (2, "red"),
        (3, None),
    ]


def test_new_members_do_not_reuse_orphaned_foreign_keys(spark, sales):
    dim_df = spark.createDataFrame(
        [(7, "red"), (8, None)], "colour_id long, colour string"
    )
    fact_df = spark.createDataFrame([(9,)], "colour_id long")
    assert rows_of(
        find_new_members(sales, {COLOUR: dim_df}, "id", fact_df)[COLOUR]
    ) == [(10, "blue")]


@pytest.mark.parametrize(
    ("facts", "members"),
    [([(1, 1), (1, 1)], [1]), ([(None, 1)], [1]), ([(1, 2)], [1]), ([(1, 1)], [1, 1])],
    ids=["repeated fact", "fact without key", "orphan", "repeated member"],
)
def test_invalid_keys_raise_key_violation(spark, facts, members):
    fact_df = spark.createDataFrame(facts, "id long, colour_id long")
    dim_rows = [(key, "red") for key in members]
    dim_df = spark.createDataFrame(dim_rows, "colour_id long, colour string")
    with pytest.raises(keys.KeyViolation):
        Star(SALES, fact_df, {COLOUR: dim_df}).require_keys()
