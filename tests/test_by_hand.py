"""Tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starprep.learning.holdout import held_out
from starprep.plans import exploration, features, lifecycle, quality, salvage, spellings
from tests.datasets import ALIASES, write_data_dir
from tests.support import assert_same_rows, rows_of

SALE = {"transaction": "Vente"}
VILLA = {"type_bien": "Villa"}


def folder(tmp_path, **tables: list[dict]) -> str:
    """Write a test data directory, defaulting ``annonce_id`` and ``row_ord`` to the row index."""
    indexed_tables = {
        name: [
            {"annonce_id": str(n), "row_ord": n, **row} for n, row in enumerate(rows)
        ]
        for name, rows in tables.items()
    }
    return write_data_dir(tmp_path, {"ville_aliases": ALIASES, **indexed_tables})


def make_price_history(**listings: list[tuple[int, int, int]]) -> list[dict]:
    """Build raw sale records in Fes from each listing's (month, day, price) observations."""
    return [
        {"annonce_id": listing_id, "ville": "fes", "prix": str(price), **SALE}
        | {"collected_at": datetime(2025, month, day)}
        for listing_id, observations in listings.items()
        for month, day, price in observations
    ]


def test_property_age_uses_current_year_by_default(spark, tmp_path):
    data_dir = folder(tmp_path, annonces_clean=[{"annee_construction": 2000}])
    year = spark.sql("SELECT year(current_date())").first()[0]
    assert features.enrich_listings(spark, data_dir).first().age_bien == year - 2000


def test_dot_is_thousands_separator_before_unit_but_not_multiplier(spark, tmp_path):
    prices = {
        "850.000 DH": 850_000,
        "7.500 dh": 7_500,
        "1.250.000 DH": 1_250_000,
        "1.250,50 MAD": 1_250.5,
        "7.50 dh": 7.5,
        "1.250 MDH": 1_250_000,
        "1,250 DH": None,
    }
    areas = {"1.250 m²": 1_250, "72.5 m²": 72.5, "0.500 ha": 5_000}
    records = [{"prix": text} for text in prices] + [
        {"surface": text} for text in areas
    ]
    result_df = salvage.salvage_unparsed_values(
        spark, folder(tmp_path, annonces_raw=records)
    )
    assert (
        dict(rows_of(result_df.select("raw_text", "recovered_number")))
        == prices | areas
    )


def test_extracts_missing_and_conflicting_values_from_titles(spark, tmp_path):
    listings = [
        {"titre": "Terrain 1 250 m²", "surface": 1250.0},
        {"titre": "Terrain 2 000 m²"},
        {"titre": "Terrain 1.500 m2", "surface": 500.0},
        {"titre": "F3 120 m² à louer", **SALE},
        {"titre": "Étage 2 120 m²"},
        {"titre": "Studio 72,5 m², terrasse 0 m²"},
        {"titre": "Villa - AGDAL réf. 12", "ville": "rabat"},
        {"titre": "Villa - Agdal", "ville": "Fes"},
        {"ville": "Rabat", "quartier": "Agdal"},
    ]
    result_df = salvage.recover_from_titles(
        spark, folder(tmp_path, annonces_staged=listings)
    )
    assert rows_of(result_df) == [
        ("1", "surface", "2000", "fills"),
        ("2", "surface", "1500", "contradicts"),
        ("3", "surface", "120", "fills"),
        ("3", "transaction", "Location", "contradicts"),
        ("6", "quartier", "Agdal", "fills"),
    ]


def test_repairs_tenfold_price_in_small_group_using_other_cities(spark, tmp_path):
    apartment = {"type_bien": "Appartement", "surface": 100.0, **SALE}
    listings = [
        {**apartment, "ville": "Ifrane", "prix": n * 1_000_000} for n in (10, 1, 1)
    ]
    listings += [
        {**apartment, "ville": "Fes", "prix": 900_000 + n * 10_000} for n in range(20)
    ]
    result_df = salvage.repair_price_magnitudes(
        spark, folder(tmp_path, annonces_clean=listings)
    )
    assert rows_of(result_df) == [("0", 10_000_000, 10, 1_000_000, 10_000.0)]


def test_same_listing_price_index_counts_every_pair(spark, tmp_path):
    feed = make_price_history(
        tripled=[(1, 5, 100), (2, 5, 300), (3, 5, 240)],
        cut=[(1, 5, 400), (2, 5, 350), (2, 20, 300)],
        paused=[(1, 5, 100), (3, 5, 900)],
    )
    data_dir = folder(tmp_path, annonces_raw=feed)
    february = ("Vente", date(2025, 2, 1))
    march = ("Vente", date(2025, 3, 1))
    assert_same_rows(
        rows_of(lifecycle.same_listing_price_index(spark, data_dir)),
        [(*february, 2, 0, 1.5, 150.0), (*march, 1, 0, 0.8, 120.0)],
    )
    assert_same_rows(
        rows_of(lifecycle.same_listing_price_index(spark, data_dir, widest_move=2)),
        [(*february, 2, 1, 0.75, 75.0), (*march, 1, 0, 0.8, 60.0)],
    )


def test_aggregates_price_changes_by_month(spark, tmp_path):
    feed = make_price_history(
        a=[(1, 1, 100), (1, 2, 100), (1, 3, 90), (1, 4, 1), (2, 1, 135)],
        b=[(1, 1, 200), (1, 9, 140)],
    )
    assert_same_rows(
        rows_of(
            lifecycle.price_changes_by_month(spark, folder(tmp_path, annonces_raw=feed))
        ),
        [(date(2025, 1, 1), "cut", 2, -20.0), (date(2025, 2, 1), "rise", 1, 50.0)],
    )


def test_daily_inventory_counts(spark, tmp_path):
    feed = make_price_history(a=[(1, 1, 5), (1, 4, 5), (1, 19, 5)], b=[(1, 2, 5)])
    result_df = lifecycle.daily_inventory(spark, folder(tmp_path, annonces_raw=feed))
    assert [(city, day.day, *counts) for city, day, *counts in rows_of(result_df)] == [
        ("Fes", 1, 1, 1, 0),
        ("Fes", 2, 2, 1, 1),
        ("Fes", 3, 1, 0, 0),
        ("Fes", 4, 1, 0, 1),
        ("Fes", 19, 1, 1, 1),
    ]


def test_time_on_market_treats_active_listings_as_censored(spark, tmp_path):
    feed = make_price_history(
        brief=[(1, 1, 5), (1, 3, 5)],
        longer=[(1, 1, 5), (1, 11, 5)],
        open_early=[(3, 10, 5), (3, 15, 5)],
        open_late=[(3, 3, 5), (3, 15, 5)],
    )
    assert rows_of(
        lifecycle.time_on_market(spark, folder(tmp_path, annonces_raw=feed))
    ) == [
        ("Vente", 2, 4, 1, 0.75),
        ("Vente", 5, 3, 0, 0.75),
        ("Vente", 10, 2, 1, 0.375),
        ("Vente", 12, 1, 0, 0.375),
    ]


def test_imputation_is_evaluated_on_held_out_listings(spark, tmp_path):
    ids_df = spark.range(60).select(F.col("id").cast("string").alias("annonce_id"))
    is_held_out = held_out(F.lit(True), "fill_values")
    listing_ids = [
        row[0]
        for row in ids_df.filter(~is_held_out).take(1)
        + ids_df.filter(is_held_out).take(4)
    ]
    known_values = [
        ("Atlas", 1.0),
        ("Atlas", 1.0),
        ("Centre", 5.0),
        ("Centre", 5.0),
        ("Centre", 5.0),
    ]
    listings = [
        {
            **VILLA,
            "annonce_id": listing_id,
            "ville": "Fes",
            "quartier": district,
            "etage": floor,
        }
        for listing_id, (district, floor) in zip(listing_ids, known_values)
    ]
    result_df = quality.backtest_fill_values(
        spark, folder(tmp_path, annonces_staged=listings)
    )
    assert rows_of(result_df.filter("compared > 0")) == [
        ("etage", 4, 0.25, 3.0),
        ("quartier", 4, 0.25, None),
    ]


def test_reconciliation_accounts_for_every_record(spark, tmp_path):
    valid_fields = {
        **VILLA,
        "prix": "9",
        "surface": "90",
        "nb_chambres": "2",
        "nb_salles_bain": "1",
    }
    feed = [
        {**valid_fields, "annonce_id": "A", "ville": "casa"},
        {**valid_fields, "annonce_id": "A", "ville": "rabat"},
        {**valid_fields, "annonce_id": "B", "ville": "Casablanca", "surface": "29"},
        {**valid_fields, "annonce_id": None, "ville": "rabat"},
    ]
    result_df = quality.reconcile_listing_counts(
        spark, folder(tmp_path, annonces_raw=feed)
    )
    assert rows_of(result_df) == [
        ("Casablanca", 3, 0, 1, 1, 1),
        ("Rabat", 1, 1, 0, 0, 0),
    ]


def test_measures_functional_dependencies_between_city_and_district(spark, tmp_path):
    locations = [
        ("Fes", "Atlas"),
        ("Fes", "Atlas"),
        ("Fes", "Medina"),
        ("Rabat", "Agdal"),
    ]
    locations += [("Rabat", None)]
    listings = [{"ville": city, "quartier": district} for city, district in locations]
    result_df = exploration.measure_dependencies(
        spark, folder(tmp_path, annonces_clean=listings)
    )
    assert rows_of(result_df) == [
        ("quartier", "ville", 4, 1.0, 0.75),
        ("ville", "quartier", 4, 0.75, 0.5),
    ]


def test_profiles_value_formats(spark, tmp_path):
    feed = [{"prix": text} for text in ("850 DH", "120 mad", "120 mad", "72,5", None)]
    result_df = exploration.profile_value_formats(
        spark, folder(tmp_path, annonces_raw=feed)
    )
    assert rows_of(result_df) == [
        ("prix", "99,9", 1, 1, "72,5"),
        ("prix", "999 a", 3, 2, "120 mad"),
    ]


def test_suggests_district_aliases_within_each_city(spark, tmp_path):
    locations = [("casa", "Maârif")] * 3 + [("Casablanca", "MAARIF")] * 2
    locations += [("casa", "Anfa"), ("fes", "Maarif")]
    listings = [{"ville": city, "quartier": district} for city, district in locations]
    result_df = spellings.suggest_district_aliases(
        spark, folder(tmp_path, annonces_staged=listings)
    )
    assert rows_of(result_df) == [("Casablanca", "MAARIF", 2, "Maârif")]
