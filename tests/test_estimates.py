"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starprep.listings import inputs, sql
from starprep.listings.schema import FIELDS
from starprep.operators.sampling import stratified_sample
from starprep.plans import estimates
from tests.support import rows_of, run_sql


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_values(expression: str, data_dir: str) -> list:
    return (
        run_sql(f"SELECT {expression} FROM annonces_raw", data_dir)[0]
        .drop_null()
        .to_pylist()
    )


def assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    values, tolerance = np.array(values), 0.001 * len(values) + 1
    assert (values < estimate).sum() <= quantile * len(values) + tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - tolerance


def assert_near_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    staged = run_sql(
        "SELECT type_bien, transaction, prix FROM annonces_staged", data_dir
    )
    for row in rows_of(staged):
        if None not in row:
            prices[row[:2]].append(row[2])
    actual = rows_of(estimates.approx_price_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(prices)
    for property_type, transaction, percentile, price_count, estimate in actual:
        assert price_count == len(prices[property_type, transaction])
        assert_near_rank(estimate, prices[property_type, transaction], percentile / 100)


def test_outlier_counts_match_returned_iqr_fences(spark, data_dir):
    actual = rows_of(estimates.approx_outlier_fences(spark, data_dir))
    assert len(actual) == 4
    for column, numeric_count, q1, q3, lower, upper, outlier_count in actual:
        values = query_values(sql.number(column), data_dir)
        assert numeric_count == len(values)
        assert outlier_count == sum(not lower <= value <= upper for value in values)
        if values:
            assert_near_rank(q1, values, 0.25)
            assert_near_rank(q3, values, 0.75)
            assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_distinct_profile(spark, data_dir):
    actual = rows_of(estimates.approx_distinct_profile(spark, data_dir))
    assert [row[0] for row in actual] == sorted(FIELDS)
    for column, non_null_count, estimate in actual:
        values = query_values(column, data_dir)
        assert non_null_count == len(values)
        assert_near_count(estimate, len(set(values)))


def test_rollup_counts_distinct_listings_at_each_level(spark, data_dir):
    exact_query = f"""
        SELECT ['city_month', 'city', 'month', 'all'][grouping(ville, month) + 1], ville, month,
               count(*), count(DISTINCT annonce_id)
        FROM (SELECT *, date_trunc('month', collected_at)::DATE AS month
              FROM ({sql.with_standardized_cities("annonces_raw")}))
        WHERE annonce_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (ville, month) HAVING count(*) > 0"""
    actual = rows_of(estimates.approx_listings_rollup(spark, data_dir))
    for approx_row, exact_row in zip(
        actual, rows_of(run_sql(exact_query, data_dir)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert_near_count(approx_row[4], exact_row[4])


def test_frequent_values(spark, data_dir):
    actual = rows_of(estimates.approx_frequent_values(spark, data_dir))
    for column in ("annonce_id", "titre", "quartier", "prix"):
        counts = Counter(query_values(column, data_dir))
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        total = counts.total()
        frequent_values = {value for value, n in counts.items() if n >= 0.005 * total}
        assert frequent_values <= set(reported)
        for value, (non_null_count, estimate) in reported.items():
            assert non_null_count == total
            assert counts[value] >= 0.004 * non_null_count
            assert abs(estimate - counts[value]) <= 0.001 * non_null_count


def test_stratified_sample_preserves_proportions_and_price_distributions(
    spark, data_dir
):
    listings = run_sql(
        "SELECT annonce_id, ville, type_bien, prix FROM annonces_clean", data_dir
    )
    segment_prices = defaultdict(list)
    sampled_prices = defaultdict(list)
    for row in rows_of(listings):
        segment_prices[row[1:3]].append(row[3])
    sample = rows_of(estimates.sample_listings_by_segment(spark, data_dir))
    for row in sample:
        assert row[4] == len(segment_prices[row[1:3]])
        sampled_prices[row[1:3]].append(row[3])
    assert len({row[:4] for row in sample} & set(rows_of(listings))) == len(sample)
    for segment, prices in segment_prices.items():
        assert len(sampled_prices[segment]) == math.ceil(len(prices) / 20)
        price_lists = prices, sampled_prices[segment]
        cdfs = [
            np.searchsorted(sorted(values), prices, "right") / len(values)
            for values in price_lists
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 3 / math.sqrt(
            len(sampled_prices[segment])
        )


def test_stratified_sample_depends_only_on_seed(spark, strained, small_data):
    def draw_sample(session, num_partitions: int, seed: int) -> list[tuple]:
        listings_df = inputs.clean(session, small_data).repartition(num_partitions)
        return rows_of(
            stratified_sample(listings_df, "annonce_id", ["type_bien"], 20, seed)
        )

    assert (
        draw_sample(spark, 1, seed=42)
        == draw_sample(strained, 7, seed=42)
        != draw_sample(spark, 1, seed=43)
    )
