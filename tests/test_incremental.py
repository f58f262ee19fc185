"""Tests for successive incremental loads into one warehouse. All listings are synthetic."""

import shutil
from datetime import date, datetime

import pytest

from starprep.cli import main
from starprep.limits import BROADCAST_BYTES, PATCH_ROWS
from starprep.listings import inputs
from starprep.listings.schema import STAR
from starprep.listings.warehouse import Warehouse
from starprep.plans import cleaning, incremental, market, staging
from starprep.plans.incremental_sql import FACTS_AFTER_LOADS_SQL
from starprep.plans.refresh import read_refreshed_star
from starprep.sources.versioned import KeyedTable
from tests.datasets import write_data_dir
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    rows_of,
    settings,
    stage_totals,
)

APARTMENT = {"ville": "Fes", "type_bien": "Appartement", "transaction": "Vente"}


def record(name: str, place: int, month: int, **overrides: str | None) -> dict:
    defaults = {
        "prix": "900000",
        "surface": "90",
        "nb_chambres": "2",
        "nb_salles_bain": "1",
    }
    metadata = {
        "annonce_id": name,
        "row_ord": place,
        "collected_at": datetime(2025, month, 1),
    }
    return APARTMENT | defaults | metadata | overrides


def make_listing(name: str, month: int, price: int) -> dict:
    return APARTMENT | {
        "annonce_id": name,
        "date_publication": date(2024, month, 9),
        "prix": price,
    }


def make_feed(spark, data_dir, *records: dict):
    return inputs.feed(spark, write_data_dir(data_dir, {"annonces_raw": list(records)}))


def test_upsert_ignores_late_arriving_stale_records(session, tmp_path):
    feeds = [
        [
            record("A", 1, 6, prix="600"),
            record("B", 2, 2, prix="200"),
            record("C", 3, 1),
        ],
        [
            record("A", 4, 1, prix="100"),
            record("B", 5, 3, prix="300"),
            record("C", 6, 6),
        ],
        [record("C", 7, 4, prix="400"), record("B", 8, 3, prix="301")],
    ]
    for batch_id, feed in enumerate(feeds):
        data_dir = write_data_dir(tmp_path / str(batch_id), {"annonces_raw": feed})
        staged_df = incremental.upsert_staging(session, data_dir, tmp_path / "out")
    assert rows_of(staged_df.select("annonce_id", "prix", "action")) == [
        ("A", 600.0, "unchanged"),
        ("B", 301.0, "updated"),
        ("C", 900_000.0, "unchanged"),
    ]


@pytest.mark.parametrize(
    "load", [incremental.upsert_staging, incremental.append_new_listings]
)
def test_cleaning_reads_incremental_staging_until_full_reload(spark, tmp_path, load):
    warehouse_dir = str(tmp_path / "out")
    initial_dir = write_data_dir(
        tmp_path / "first", {"annonces_raw": [record("A", 1, 1)]}
    )
    write_data_dir(tmp_path / "second", {"annonces_raw": [record("B", 2, 1)]})
    (tmp_path / "feed only").mkdir()
    shutil.copy(tmp_path / "second" / "annonces_raw.parquet", tmp_path / "feed only")

    staging.stage_listings(spark, initial_dir, warehouse_dir)
    load(spark, str(tmp_path / "feed only"), warehouse_dir)
    clean_df = cleaning.clean_listings(spark, warehouse_dir)
    assert rows_of(clean_df.select("annonce_id", "ville")) == [
        ("A", "Fes"),
        ("B", "Fes"),
    ]
    staging.stage_listings(spark, initial_dir, warehouse_dir)
    assert inputs.staged(spark, warehouse_dir).count() == 1


def test_reports_read_star_schema_after_multiple_merges(spark, tmp_path):
    warehouse_dir = str(tmp_path / "out")
    batches = [
        [make_listing("A", 1, 100), make_listing("B", 1, 5)],
        [make_listing("B", 2, 7), make_listing("C", 2, 9)],
    ]
    for batch_id, batch in enumerate(batches):
        data_dir = write_data_dir(tmp_path / str(batch_id), {"annonces_clean": batch})
        merged_df = incremental.merge_into_star(spark, data_dir, warehouse_dir)
    assert rows_of(
        merged_df.select("annonce_id", "prix", "date_id", "location_id", "action")
    ) == [
        ("A", 100, 1, 1, "kept"),
        ("B", 7, 2, 1, "replaced"),
        ("C", 9, 2, 1, "inserted"),
    ]
    assert {
        row.listings
        for row in market.market_overview_cube(spark, warehouse_dir).collect()
    } == {3}


def test_monthly_summary_aggregates_all_batches(spark, tmp_path):
    batches = [
        [make_listing("A", 1, 100), make_listing("B", 2, 5)],
        [make_listing("C", 1, 7)],
        [make_listing("B", 3, 6)],
    ]
    for batch_id, batch in enumerate(batches):
        data_dir = write_data_dir(tmp_path / str(batch_id), {"annonces_clean": batch})
        summary_df = incremental.refresh_monthly_summary(
            spark, data_dir, tmp_path / "out"
        )
    assert rows_of(summary_df) == [
        (date(2024, 1, 1), "Fes", "Vente", 2, 107.0, False),
        (date(2024, 3, 1), "Fes", "Vente", 1, 6.0, True),
    ]


@pytest.mark.parametrize(
    "merge", [incremental.upsert_staging, incremental.merge_into_star]
)
def test_small_batch_does_not_rewrite_or_shuffle_existing_rows(spark, tmp_path, merge):
    existing_rows = [{"annonce_id": str(n)} for n in range(20_000)]
    tables = {"annonces_staged": existing_rows, "fact_annonces": existing_rows}
    for batch_id in range(2):
        listing_id = str(batch_id)
        tables |= {
            "annonces_raw": [record(listing_id, 1, 1)],
            "annonces_clean": [make_listing(listing_id, 1, 5)],
        }
        with stage_totals(spark) as record_counts:
            merged = merge(
                spark, write_data_dir(tmp_path / listing_id, tables), tmp_path / "out"
            ).toArrow()
    assert len(merged) == len(existing_rows)
    assert 0 < record_counts["written"] < 100 and record_counts["shuffled"] < 100


def test_tables_are_read_without_shuffle_after_large_batches(spark, awkward_data):
    warehouse = Warehouse(spark)
    feed_df = inputs.feed(spark, awkward_data)
    incremental.init_merged_staging(awkward_data, warehouse)
    with settings(spark, {PATCH_ROWS.setting: 5}):
        for batch_id in range(2):
            batch_df = feed_df.filter(f"pmod(hash(row_ord), 2) = {batch_id}")
            star = incremental.run_incremental_load(batch_df, warehouse, None, 2025)
    assert "Exchange" not in get_query_plan(
        inputs.staged(spark, warehouse.root)
    ) + get_query_plan(star.fact)
    assert_matches_sql(
        star.flatten().drop(*STAR.foreign_keys), FACTS_AFTER_LOADS_SQL, awkward_data
    )
    entries = warehouse.history("star_updated")
    assert (
        sum(entry["inserted"] - entry["removed"] for entry in entries)
        == star.fact.count()
    )


def test_upsert_preserves_actions_above_broadcast_threshold(spark, small_data):
    expected = rows_of(incremental.upsert_staging(spark, small_data))
    with settings(spark, {PATCH_ROWS.setting: 5, BROADCAST_BYTES.setting: 200}):
        assert rows_of(incremental.upsert_staging(spark, small_data)) == expected


@pytest.mark.parametrize("patch_rows", [1, 100])
def test_align_with_detects_value_moved_to_null_column(spark, tmp_path, patch_rows):
    schema = "id long, a long, b long"
    old_df = spark.createDataFrame(
        [(1, 5, None), (2, 5, None), (3, None, None)], schema
    )
    new_rows = [(1, 5, None), (2, None, 5), (4, None, None)]
    table = KeyedTable(spark, str(tmp_path), old_df.schema, "id")
    table.replace(old_df)
    with settings(spark, {PATCH_ROWS.setting: patch_rows}):
        counts = table.align_with(spark.createDataFrame(new_rows, schema))
    assert counts == {"inserted": 1, "changed": 1, "removed": 1}
    assert rows_of(table.read().drop("action")) == new_rows


def test_unchanged_listings_are_reimputed_from_updated_statistics(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "out")
    first_batch = [
        record("A", 1, 1),
        record("B", 2, 1, nb_chambres=None),
        record("C", 3, 1, ville="x"),
    ]
    path = inputs.table_path(
        write_data_dir(tmp_path / "first", {"annonces_raw": first_batch}), inputs.FEED
    )
    assert main(["load", "--input", path, "--output", warehouse.root]) == 0
    initial_rows = rows_of(read_refreshed_star(warehouse).flatten())

    undersized_record = record("C", 4, 2, surface="12", nb_chambres="4")
    new_record = record("D", 5, 2, nb_chambres="4", ville="casa")
    second_batch_df = make_feed(
        spark, tmp_path / "second", undersized_record, new_record
    )
    original_apply = KeyedTable.apply

    def fail_on_fact_table(table, *args):
        if table.steps.folder.endswith(STAR.fact_table):
            raise OSError("made-up outage")
        return original_apply(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "apply", fail_on_fact_table)
        incremental.run_incremental_load(second_batch_df, warehouse)
    assert rows_of(read_refreshed_star(warehouse).flatten()) == initial_rows

    facts_df = incremental.run_incremental_load(second_batch_df, warehouse).flatten()
    assert rows_of(
        facts_df.select("annonce_id", "nb_chambres", "ville", "location_id")
    ) == [
        ("A", 2, "Fes", 1),
        ("B", 4, "Fes", 1),
        ("D", 4, "Casablanca", 3),
    ]
    entries = warehouse.history("star_updated")
    counts = [
        (entry["inserted"], entry["changed"], entry["removed"]) for entry in entries
    ]
    assert counts == [(3, 0, 0), (1, 1, 1)]


def test_out_of_order_batches_match_single_merge(spark, awkward_data):
    warehouse = Warehouse(spark)
    feed_df = inputs.feed(spark, awkward_data)
    table = incremental.init_merged_staging(awkward_data, warehouse)
    for batch_id in (2, 0, 2):
        incremental.upsert_feed(
            feed_df.filter(f"pmod(row_ord, 3) = {batch_id}"), table, warehouse
        )
    star = incremental.run_incremental_load(
        feed_df.filter("pmod(row_ord, 3) = 1"), warehouse, None, 2025
    )
    assert_matches_sql(
        star.flatten().drop(*STAR.foreign_keys), FACTS_AFTER_LOADS_SQL, awkward_data
    )
