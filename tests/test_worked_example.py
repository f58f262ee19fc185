"""End-to-end tests of all four stages on 13 synthetic records with hand-computed results."""

import csv
from pathlib import Path

import pytest

from starprep.cli import main
from starprep.listings import inputs
from starprep.listings.warehouse import Warehouse
from starprep.plans.handoffs import enrich_handoff
from starprep.plans.refresh import Refresh, read_refreshed_star
from starprep.plans.star import read_star
from tests.datasets import HEADER
from tests.support import assert_same_rows, rows_of

DELIVERY = """\
A01,2024-01-15,Bel appartement, CASA ,Maarif,Appartement,Vente,1000000,80,2,1,3,2010
A02,2024-03-31,Appartement neuf,casablanca,Anfa,Appartement,Vente,300000.5,150,4,1,1,2011
A03,,Villa ou APPARTEMENT,Casa,,,,30000.5,96,,,,
A01,2025-01-01,Doublon,rabat,Agdal,Villa,Vente,1,50,1,1,1,1990
A04,2024-04-01,Villa piscine,FÈS,Atlas,Villa,,3000000,240,5,3,0,2000
A05,not-a-date,Terrain nu,fes,NA,Terrain,Vente,450000,500,,,,1995
A06,2024-07-10,Bureau centre,Salé,,Bureau,Location,7500,120,0,1,2,2018
A07,2024-10-05,Villa de luxe,Rabat,Souissi,Villa,Vente,20000000,800,10,6,0,2020
A08,2024-12-20,Petit appartement,rabat,Agdal,Appartement,Location,3000,29.9,3,1,5,2015
A09,2024-02-01,Villa geante,Rabat,Agdal,Villa,Vente,5000000,600,11,4,0,2005
A10,2024-02-02,Villa spa,Rabat,,Villa,Vente,4000000,300,6,7,0,2008
A11,2024-02-03,Villa palais,Rabat,Agdal,Villa,Vente,20000001,2000,8,5,0,2012
A12,2024-01-15,Duplex lumineux,RABAT,,Duplex,Location,9000,30,3,2,4,2022
"""

# A08-A11 fail range checks but still supply the imputed latest date, Rabat district and medians.
CLEAN = """\
A01,2024-01-15,Bel appartement,Casablanca,Maarif,Appartement,Vente,1000000,80.0,2,1,3,2010
A12,2024-01-15,Duplex lumineux,Rabat,Agdal,Duplex,Location,9000,30.0,3,2,4,2022
A02,2024-03-31,Appartement neuf,Casablanca,Anfa,Appartement,Vente,300000,150.0,4,1,1,2011
A04,2024-04-01,Villa piscine,Fes,Atlas,Villa,Vente,3000000,240.0,5,3,0,2000
A06,2024-07-10,Bureau centre,salé,Unknown,Bureau,Location,7500,120.0,0,1,2,2018
A07,2024-10-05,Villa de luxe,Rabat,Souissi,Villa,Vente,20000000,800.0,10,6,0,2020
A03,2024-12-20,Villa ou APPARTEMENT,Casablanca,Anfa,Appartement,Location,30000,96.0,3,1,3,2010
A05,2024-12-20,Terrain nu,Fes,Atlas,Terrain,Vente,450000,500.0,0,0,0,1995
"""


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> Path:
    inbox = tmp_path_factory.mktemp("inbox")
    output = tmp_path_factory.mktemp("it's a warehouse")
    (inbox / "annonces.csv").write_text(f"{HEADER}\n{DELIVERY}", encoding="utf-8")
    args = ["--input", str(inbox), "--output", str(output), "--as-of-year", "2025"]
    assert main(["refresh", *args]) == 0
    return output


def read_csv_lines(csv_dir: Path) -> list[str]:
    parts = [
        path.read_text("utf-8").splitlines() for path in sorted(csv_dir.glob("*.csv"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *[line for lines in parts for line in lines[1:]]]


def test_staging_row_counts_reconcile(spark, output):
    (entry,) = Warehouse(spark, output).history("staging_reloaded")
    metrics = ("rows_read", "rows_staged", "repeats_dropped", "rows_quarantined")
    assert [entry[name] for name in metrics] == [13, 12, 1, 0]


def test_clean_handoff_is_imputed_and_sorted_by_date(output):
    assert read_csv_lines(output / "handoff" / "clean") == [HEADER, *CLEAN.splitlines()]


def test_feature_handoff_has_expected_values(output):
    records = csv.reader(read_csv_lines(output / "handoff" / "features")[1:])
    actual = {row[0]: ",".join(row[13:]) for row in records}
    assert actual == {
        "A01": "12500,15,Moyen,Petit,2024,1,1",
        "A02": "2000,14,Economique,Moyen,2024,3,1",
        "A03": "312,15,Economique,Moyen,2024,12,4",
        "A04": "12500,25,Haut Standing,Grand,2024,4,2",
        "A05": "900,30,Moyen,Grand,2024,12,4",
        "A06": "62,7,Economique,Moyen,2024,7,3",
        "A07": "25000,5,Luxe,Grand,2024,10,4",
        "A12": "300,3,Economique,Petit,2024,1,1",
    }


def test_surrogate_keys_are_assigned_in_publication_order(spark, output):
    star = read_refreshed_star(Warehouse(spark, output))
    assert rows_of(star.fact.select("annonce_id", *star.spec.foreign_keys)) == [
        ("A01", 1, 1, 1, 1),
        ("A02", 2, 3, 3, 3),
        ("A03", 6, 3, 3, 2),
        ("A04", 3, 4, 4, 4),
        ("A05", 6, 4, 6, 1),
        ("A06", 4, 5, 5, 2),
        ("A07", 5, 6, 4, 5),
        ("A12", 1, 2, 2, 2),
    ]
    assert [dim_df.count() for dim_df in star.members.values()] == [6, 6, 6, 5]


def test_enrich_and_model_rebuild_same_star_schema_from_handoffs(
    spark, output, tmp_path
):
    features = tmp_path / "handoff" / "features"
    output_args = ["--output", str(tmp_path)]
    enrich_args = ["--input", str(output / "handoff" / "clean"), "--as-of-year", "2025"]
    assert main(["enrich", *enrich_args, *output_args]) == 0
    assert main(["model", "--input", str(features), *output_args]) == 0
    expected = rows_of(read_refreshed_star(Warehouse(spark, output)).flatten())
    assert rows_of(read_star(Warehouse(spark, tmp_path)).flatten()) == expected

    invalid_csv = tmp_path / "edited.csv"
    invalid_csv.write_text(
        "\n".join(read_csv_lines(features)).replace("2024-03-31", "2024-02-31"), "utf-8"
    )
    assert main(["model", "--input", str(invalid_csv), *output_args]) == 1
    assert rows_of(read_star(Warehouse(spark, tmp_path)).flatten()) == expected


def test_columns_are_matched_by_header_and_invalid_date_becomes_null(spark, tmp_path):
    lines = [HEADER, CLEAN.splitlines()[0].replace("2024-01-15", "soon")]
    reordered_csv = tmp_path / "mirrored.csv"
    reordered_csv.write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in lines)
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    Refresh(warehouse, str(reordered_csv), "csv").stage()
    assert rows_of(inputs.staged(spark, warehouse.root).select("prix", "surface")) == [
        (1e6, 80.0)
    ]
    enrich_handoff(str(reordered_csv), warehouse, 2025)
    expected_line = lines[1].replace("soon", "") + ",12500,15,Moyen,Petit,,,"
    assert read_csv_lines(tmp_path / "out" / "handoff" / "features")[1:] == [
        expected_line
    ]


def test_outlier_report_includes_dropped_listings(spark, output):
    report = spark.read.parquet(str(output / "reports" / "outliers"))
    assert_same_rows(
        rows_of(report),
        [
            ("prix", 24750.0, 4250000.0, -6313125.0, 10587875.0, 2, 200 / 12),
            ("surface", 92.0, 525.0, -557.5, 1174.5, 1, 100 / 12),
            ("nb_chambres", 2.75, 6.5, -2.875, 12.125, 0, 0.0),
            ("nb_salles_bain", 1.0, 4.25, -3.875, 9.125, 0, 0.0),
            ("total", None, None, None, None, 3, 25.0),
        ],
    )
