"""Tests for load job outputs, failure recovery and idempotency."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from starprep.cli import discover_jobs, main
from starprep.listings import inputs, rules
from starprep.listings.warehouse import Warehouse
from starprep.operators.keys import KeyViolation
from starprep.operators.rows import SchemaError
from starprep.plans import (
    cleaning,
    expectations,
    exploration,
    incremental,
    maintenance,
    quality,
    repairs,
    staging,
    star,
)
from starprep.plans.features import read_features, with_features
from starprep.plans.refresh import Refresh, get_completed_stages, read_refreshed_star
from starprep.plans.refresh_sql import REFRESHED_STAR_SQL
from tests.datasets import HEADER, write_data_dir
from tests.support import assert_matches_sql, rows_of


def snapshot(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_staging_rejects_feed_with_missing_column(spark, awkward_data, tmp_path):
    incomplete_df = inputs.feed(spark, awkward_data).drop("etage")
    incomplete_df.write.parquet(inputs.table_path(tmp_path, inputs.FEED))
    with pytest.raises(SchemaError, match="etage"):
        staging.stage_listings(spark, str(tmp_path))


def test_multiline_csv_preserves_line_breaks_and_keeps_first_record(spark, tmp_path):
    empty_fields = "," * 10
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_text(
        f'{HEADER}\nA,,"two\nlines"{empty_fields}\nA,,later{empty_fields}\n'
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    Refresh(warehouse, str(csv_path), "multiline-csv").stage()
    staged_df = spark.table(staging.ensure_staging_table(warehouse))
    assert rows_of(staged_df.select("annonce_id", "titre", "row_ord")) == [
        ("A", "two\nlines", 1)
    ]


def test_key_violation_aborts_star_reload_before_overwrite(
    spark, awkward_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    features_df = with_features(inputs.clean(spark, awkward_data))
    star.reload_star(features_df, "row_ord", warehouse)
    before = snapshot(tmp_path / "star")
    with pytest.raises(KeyViolation):
        star.reload_star(features_df.union(features_df), "row_ord", warehouse)
    assert snapshot(tmp_path / "star") == before


def test_failed_refresh_resumes_without_rerunning_completed_stages(
    spark, awkward_data, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    refresh = Refresh(
        warehouse, inputs.table_path(awkward_data, inputs.FEED), as_of_year=2025
    )

    def fail_after_partial_write():
        (tmp_path / "handoff" / "features").mkdir(exist_ok=True)
        (tmp_path / "handoff" / "features" / "part-0.csv").write_text("half,written")
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "enrich", fail_after_partial_write)
        refresh.run()
    assert [entry["stage"] for entry in warehouse.history("refresh_failed")] == [
        "features"
    ]
    with pytest.raises(RuntimeError):
        read_refreshed_star(warehouse)

    completed_dirs = [
        tmp_path / "staging",
        tmp_path / "clean",
        tmp_path / "handoff" / "clean",
    ]
    before = list(map(snapshot, completed_dirs))
    loaded_star = refresh.run(resume=True)
    assert list(map(snapshot, completed_dirs)) == before
    assert get_completed_stages(warehouse) == {
        "staging": 1,
        "clean": 1,
        "features": 2,
        "star": 2,
    }
    assert_matches_sql(loaded_star.flatten(), REFRESHED_STAR_SQL, awkward_data)
    assert read_features(warehouse).count() == loaded_star.fact.count()


def test_jobs_accept_refreshed_warehouse_as_data_dir(spark, awkward_data, tmp_path):
    feed_path = inputs.table_path(awkward_data, inputs.FEED)
    warehouse = str(tmp_path)
    loaded = Refresh(Warehouse(spark, warehouse), feed_path, as_of_year=2025).run()
    assert quality.check_derived_values(spark, warehouse).isEmpty()
    assert rows_of(star.build_star(spark, warehouse, as_of_year=2025)) == rows_of(
        loaded.flatten()
    )
    fill_values_df = spark.read.parquet(str(tmp_path / "clean" / "fill_values"))
    assert rows_of(cleaning.fit_fill_values(spark, warehouse)) == rows_of(
        fill_values_df
    )


def test_refresh_does_not_overwrite_input_aliases(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    aliases_dir = tmp_path / "clean" / "ville_aliases"
    default_aliases = rows_of(Refresh(warehouse, "unused").stored_aliases())
    before = snapshot(aliases_dir)
    reloaded_df = Refresh(
        warehouse, "unused", aliases_path=f"{aliases_dir}/"
    ).stored_aliases()
    assert rows_of(reloaded_df) == default_aliases == sorted(rules.CITY_ALIASES.items())
    assert snapshot(aliases_dir) == before


def test_resume_reruns_all_stages_when_input_or_config_changes(
    spark, tmp_path, monkeypatch
):
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_text("first")
    refresh = Refresh(Warehouse(spark, tmp_path / "out"), str(csv_path), "csv")
    for stage in ("stage", "clean", "enrich", "load_star"):
        monkeypatch.setattr(refresh, stage, lambda: None)

    def resume_and_get_run_ids() -> set[int]:
        refresh.run(resume=True)
        return set(get_completed_stages(refresh.warehouse).values())

    assert resume_and_get_run_ids() == resume_and_get_run_ids() == {1}
    csv_path.write_text("corrected")
    assert resume_and_get_run_ids() == {3}
    refresh.as_of_year += 1
    assert resume_and_get_run_ids() == {4}


def test_rejected_listings_are_quarantined_with_staged_values(
    spark, awkward_data, tmp_path
):
    rejected_df = cleaning.cleaning_rejects(spark, awkward_data, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / "quarantine" / "cleaning")).select(
        "staged.*"
    )
    staged_df = inputs.staged(spark, awkward_data)
    assert rows_of(stored_df) == rows_of(
        staged_df.join(rejected_df, "annonce_id", "semi")
    )


def test_exploration_profiles_records_before_range_filters(
    spark, awkward_data, tmp_path
):
    filtered_count = exploration.explore_raw_listings(
        spark, awkward_data, tmp_path
    ).count()

    def read_report(name: str):
        return spark.read.parquet(
            str(tmp_path / "reports" / f"exploration_{name}")
        ).collect()

    row_counts = {
        (row.table_name, row.total_rows) for row in read_report("completeness")
    }
    assert row_counts == {("before", 600), ("after", filtered_count)}
    assert max(row["max"] for row in read_report("prices")) > 20_000_000
    assert {row.probability for row in read_report("price_tails")} == {0.9, 0.95, 0.99}
    assert len(read_report("outliers")) == 5


def test_dated_records_are_published_only_if_every_date_is_valid(
    spark, awkward_data, tmp_path
):
    output_path = tmp_path / "out" / "staging" / "dated_records"
    assert repairs.validate_dates_strict(spark, awkward_data, tmp_path / "out").count()
    assert not output_path.exists()
    records = [{"row_ord": 1, "date_publication": "2025-3-7"}, {"row_ord": 2}]
    valid_data_dir = write_data_dir(tmp_path / "in", {"annonces_raw": records})
    assert repairs.validate_dates_strict(
        spark, valid_data_dir, tmp_path / "out"
    ).isEmpty()
    dates_df = spark.read.parquet(str(output_path)).select("date_publication")
    assert rows_of(dates_df) == [(date(2025, 3, 7),), (None,)]


def test_append_is_idempotent(spark, awkward_data, tmp_path):
    first_run = rows_of(incremental.append_new_listings(spark, awkward_data, tmp_path))
    assert (
        rows_of(incremental.append_new_listings(spark, awkward_data, tmp_path))
        == first_run
    )
    entries = Warehouse(spark, tmp_path).history("staging_appended")
    counts = [entry["rows_appended"] for entry in entries]
    assert counts == [sum(row[-1] for row in first_run), 0, 0]


def test_upsert_is_idempotent(spark, awkward_data, tmp_path):
    first_run = rows_of(incremental.upsert_staging(spark, awkward_data, tmp_path))
    second_run = rows_of(incremental.upsert_staging(spark, awkward_data, tmp_path))
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]
    actions = [row[-1] for row in first_run]
    entries = Warehouse(spark, tmp_path).history("staging_merged")
    counts = [(entry["inserted"], entry["updated"]) for entry in entries]
    assert counts == [(actions.count("inserted"), actions.count("updated")), (0, 0)]


def test_monthly_summary_overwrites_affected_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    updates = {"date_publication": date(2024, 3, 9), "transaction": "Vente", "prix": 5}
    tables = {
        "dim_date": [
            {"date_id": n, "date_publication": date(2024, n, 5)} for n in (1, 2)
        ],
        "fact_annonces": [
            {"annonce_id": listing_id, "date_id": date_id, "prix": 1}
            for listing_id, date_id in zip("abc", (1, 2, None))
        ],
        "annonces_clean": [
            {"annonce_id": listing_id, **updates} for listing_id in "bc"
        ],
    }
    data_dir = write_data_dir(tmp_path / "in", tables)
    previous_files = None
    for _ in range(2):
        summary_df = incremental.refresh_monthly_summary(spark, data_dir, tmp_path)
        assert rows_of(summary_df) == [
            (date(2024, 1, 1), None, None, 1, 1.0, False),
            (date(2024, 3, 1), None, "Vente", 2, 10.0, True),
        ]
        january_files = snapshot(
            tmp_path / "reports" / "monthly_summary" / "month=2024-01-01"
        )
        assert january_files and previous_files in (None, january_files)
        previous_files = january_files


def test_star_repair_passes_quality_checks_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    assert (
        maintenance.repair_star(spark, awkward_data, tmp_path)
        .filter("repaired <> ''")
        .count()
    )
    for table_dir in (tmp_path / "repaired_star").iterdir():
        shutil.copytree(
            table_dir, inputs.table_path(tmp_path / "repaired", table_dir.name)
        )
    repaired_dir = str(tmp_path / "repaired")
    assert quality.check_foreign_keys(spark, repaired_dir).isEmpty()
    assert quality.check_derived_values(spark, repaired_dir).isEmpty()
    assert (
        maintenance.repair_star(spark, repaired_dir).filter("repaired <> ''").isEmpty()
    )


def test_failed_expectations_are_logged_without_double_counting_nulls(spark, tmp_path):
    valid_row = {
        "annonce_id": "A",
        "ville": "Fes",
        "quartier": "Centre",
        "prix": "5000",
    }
    records = [
        {**valid_row, "row_ord": 1, "prix": "on request"},
        {**valid_row, "row_ord": 2},
    ]
    data_dir = write_data_dir(tmp_path / "in", {"annonces_raw": records})
    expectations.check_expectations(spark, data_dir, tmp_path)
    (entry,) = Warehouse(spark, tmp_path).history("expectations_tested")
    assert entry["failed"] == ["annonces_raw.has_date", "annonces_raw.price_is_valid"]
    path_args = ["--input", data_dir, "--output", str(tmp_path)]
    assert main(["run", "check_expectations", *path_args, "--set", "strict=true"]) == 1
    assert len(Warehouse(spark, tmp_path).history("expectations_tested")) == 2
