"""Tests for query plan properties that must hold at any scale: scans, shuffles and task sizes."""

import re

import pytest
from pyspark.sql import functions as F

from starprep.learning import labels
from starprep.learning.classifier import fit_classifier, with_probabilities
from starprep.limits import BROADCAST_BYTES
from starprep.listings import inputs, schema
from starprep.listings.warehouse import Warehouse
from starprep.operators import ordering, quantiles
from starprep.operators.dimensions import build_star_schema
from starprep.operators.rows import dedup_by_key
from starprep.plans import (
    cleaning,
    exploration,
    market,
    quality,
    repairs,
    staging,
    star,
    steps,
)
from starprep.plans.features import with_features
from starprep.runtime import new_scratch_path
from tests.datasets import write_data_dir
from tests.support import get_query_plan, rows_of, settings, stage_totals


def find_shuffles(df) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", get_query_plan(df))


def test_imputation_does_not_shuffle_listings(spark, small_data):
    prepared_df = cleaning.prepare(
        inputs.staged(spark, small_data), inputs.aliases(spark, small_data)
    )
    fill_values = cleaning.store_fill_values(prepared_df, Warehouse(spark))
    imputed_df = cleaning.impute_from_group_stats(prepared_df, fill_values)
    assert find_shuffles(imputed_df) == []
    assert "Python" not in get_query_plan(imputed_df)


def test_stages_avoid_redundant_scans_and_shuffles(spark, tmp_path):
    num_rows = 20_000
    feed = [
        {"annonce_id": str(n), "row_ord": n, "type_bien": "Villa"}
        for n in range(num_rows)
    ]
    listings = [{**record, "prix": 9, "surface": 90} for record in feed]
    tables = {
        "annonces_raw": feed,
        "annonces_staged": listings,
        "annonces_clean": listings,
    }
    data_dir = write_data_dir(tmp_path, tables)
    passes = []
    for stage in (staging.stage_listings, cleaning.clean_listings, star.build_star):
        with stage_totals(spark) as metrics:
            stage(spark, data_dir)
        passes.append((metrics["read"] // num_rows, metrics["shuffled"] // num_rows))
    # The staging and star jobs also re-read their output to validate keys and copy it into place.
    assert passes == [(3, 2), (2, 0), (5, 1)]


def test_outlier_report_scans_listings_once(spark, tmp_path):
    listings = [
        {"annonce_id": str(n), "type_bien": "Villa", "prix": 9.0} for n in range(5_000)
    ]
    with stage_totals(spark) as metrics:
        cleaning.report_outliers(
            spark, write_data_dir(tmp_path, {inputs.STAGED: listings})
        ).collect()
    assert metrics["read"] // len(listings) == 1


def test_fact_table_build_avoids_shuffle_and_prunes_title_column(spark, small_data):
    fact_df = build_star_schema(
        with_features(inputs.clean(spark, small_data)), schema.STAR, "row_ord"
    ).fact
    assert find_shuffles(fact_df) == []
    assert "titre" not in get_query_plan(fact_df)


def test_foreign_keys_are_checked_in_one_scan_without_a_shuffle(spark, small_data):
    orphans_df = quality.check_foreign_keys(spark, small_data)
    assert find_shuffles(orphans_df) == []
    assert (
        len(re.findall(r"FileScan parquet \[annonce_id", get_query_plan(orphans_df)))
        == 1
    )


def test_range_and_fact_filters_are_pushed_down(spark, small_data):
    filtered_df = steps.filter_staged_within_limits(spark, small_data)
    assert "PushedFilters: [IsNotNull(surface)" in get_query_plan(filtered_df)
    assert "GreaterThan(prix_m2,0)" in get_query_plan(
        market.mix_adjusted_price_index(spark, small_data)
    )


def test_dedup_partially_aggregates_before_single_shuffle(spark, small_data):
    deduped_df = dedup_by_key(
        inputs.feed(spark, small_data), ["annonce_id"], ["row_ord"]
    )
    assert find_shuffles(deduped_df) == ["hashpartitioning"]
    assert "partial_min(" in get_query_plan(deduped_df)


@pytest.mark.parametrize("job", [quality.load_audit, repairs.consolidate_repeats])
def test_records_are_partially_aggregated_before_first_shuffle(spark, small_data, job):
    map_side_plan = get_query_plan(job(spark, small_data)).split(
        "Exchange hashpartitioning"
    )[-1]
    assert "partial_" in map_side_plan.splitlines()[1]


@pytest.mark.parametrize("job", [quality.load_audit, repairs.consolidate_repeats])
def test_unique_records_skip_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, job
):
    feed = [
        {"annonce_id": str(n % 19_500), "row_ord": n, "prix": str(n)}
        for n in range(20_000)
    ]
    data_dir = write_data_dir(tmp_path, {inputs.FEED: feed})
    low_limits = {
        BROADCAST_BYTES.setting: 2_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, low_limits), stage_totals(spark) as metrics:
        actual = rows_of(job(spark, data_dir))
    assert actual == rows_of(job(spark, data_dir))
    # Counting records per ID still shuffles each ID once.
    assert metrics["shuffled"] < 1.3 * len(feed)


def test_classifier_scores_without_a_shuffle(spark, small_data):
    listings_df = labels.with_title_tokens(inputs.clean(spark, small_data))
    model = fit_classifier(
        listings_df.filter("type_bien = 'Villa'"), "type_bien", ["Villa", "Riad"]
    )
    assert find_shuffles(with_probabilities(listings_df, model)) == []


def test_preview_avoids_global_sort(spark, small_data):
    preview_df = exploration.preview_first_rows(spark, small_data)
    assert find_shuffles(
        preview_df
    ) == [] and "TakeOrderedAndProject" in get_query_plan(preview_df)


def test_global_ordering_and_skewed_groups_are_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(750_000).withColumn(
        "g", F.when(F.col("id") % 3 > 0, F.col("id") % 999)
    )
    for result_df, column in (
        (ordering.with_row_number(df, ["id"]), "position"),
        (ordering.with_row_number(df, ["id"], ["g"]), "position"),
        (quantiles.ranked_values(df, "id", ["g"]), "below"),
    ):
        partition_counts = (
            result_df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
        )
        assert max(count for _, count in partition_counts) < 750_000 / 4


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "step")
