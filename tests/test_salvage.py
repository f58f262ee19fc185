"""Tests for recovering values from non-standard formats. All records and strings are synthetic."""

import random
from datetime import date, datetime, timedelta

from starprep.listings import sql
from starprep.listings.schema import DATE, NUMBERS
from starprep.plans import salvage
from tests.datasets import ALIASES, write_data_dir
from tests.support import assert_matches_sql, assert_same_rows, rows_of

MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
COLLECTED_AT = datetime(2025, 3, 1, 9, 30)


def run_salvage_cases(spark, base_dir, cases: list[tuple[str, str]]) -> list:
    """Return the recovered value, or None, for each (column, raw text) pair in input order."""
    records = [
        {"row_ord": index, "collected_at": COLLECTED_AT, column: text}
        for index, (column, text) in enumerate(cases)
    ]
    result_df = salvage.salvage_unparsed_values(
        spark, write_data_dir(base_dir, {"annonces_raw": records})
    )
    values = rows_of(result_df.select("row_ord", "recovered_number", "recovered_date"))
    return [number if day is None else day for _, number, day in values]


def test_numbers_round_trip_through_all_formats(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for thousands in rng.sample(range(1_000, 20_000), 50):
        price, area = thousands * 1000, thousands / 100
        for text in (
            f"{price:,}".replace(",", " "),
            f"{price:,} MAD".replace(",", "\N{NARROW NO-BREAK SPACE}"),
            f"{price:,}dhs".replace(",", "."),
            f"{price},00 DH",
            f"{thousands}K",
            f"{thousands / 1000} Mdh",
        ):
            expected["prix", text] = price
        for text in (
            f"{area} m²",
            f"{area}M2".replace(".", ","),
            f"{area / 10_000:.6f} ha",
        ):
            expected["surface", text] = area
    expected |= {
        ("etage", text): n for n, text in enumerate(["RDC", "1er", "2ème", "3e étage"])
    }
    expected |= {
        ("nb_chambres", text): n
        for n, text in enumerate(["aucune", "Une", "deux", "٣"])
    }
    assert run_salvage_cases(spark, tmp_path, list(expected)) == list(expected.values())


def test_dates_round_trip_through_all_formats(spark, tmp_path):
    expected = {"hier": date(2025, 2, 28), "Il y a 30 jours": date(2025, 1, 30)}
    for day in (date(2023, 12, 25) + timedelta(offset) for offset in range(0, 400, 11)):
        long_form = f"{day.day} {MONTHS.split()[day.month - 1]} {day.year}"
        date_strings = f"{day:%Y%m%d}", f"{day:%d/%m/%Y}", f"{day} 14:30:00", long_form
        expected |= dict.fromkeys(date_strings, day)
    cases = [(DATE, text) for text in expected]
    assert run_salvage_cases(spark, tmp_path, cases) == list(expected.values())


def test_ambiguous_and_invalid_values_are_not_recovered(spark, tmp_path):
    cases = [
        ("prix", text)
        for text in ("1,250", "12 50", "à débattre", "Infinity", "dh", "")
    ]
    cases += [
        ("nb_chambres", "3+"),
        ("annee_construction", "neuf"),
        ("etage", "dernier"),
    ]
    cases += [(DATE, text) for text in ("30/02/2025", "03/17/2025", "2025-04")]
    assert run_salvage_cases(spark, tmp_path, cases) == [None] * len(cases)


def test_reports_exactly_the_values_that_fail_casting(spark, awkward_data):
    result_df = salvage.salvage_unparsed_values(spark, awkward_data)
    expected_sql = f"""
    SELECT row_ord, column_name, value AS raw_text
    FROM ({sql.unpivot_columns("annonces_raw", [DATE, *NUMBERS], "VARCHAR")})
    WHERE value IS NOT NULL
    AND if(column_name = '{DATE}', {sql.day("value")} IS NULL, {sql.number("value")} IS NULL)"""
    assert_matches_sql(
        result_df.select("row_ord", "column_name", "raw_text"),
        expected_sql,
        awkward_data,
    )


def test_city_is_inferred_only_from_unambiguous_district(spark, tmp_path):
    locations = (
        [("casa", "Maarif")] * 5 + [("Rabat", "Centre")] * 6 + [("Fes", "Centre")] * 2
    )
    locations += [
        (None, " MAARIF"),
        (None, "Centre"),
        (None, "Nulle part"),
        (None, None),
    ]
    staged = [
        {"annonce_id": str(n), "ville": city, "quartier": district}
        for n, (city, district) in enumerate(locations)
    ]
    data_dir = write_data_dir(
        tmp_path, {"annonces_staged": staged, "ville_aliases": ALIASES}
    )
    assert rows_of(
        salvage.infer_missing_cities(spark, data_dir).drop("annonce_id")
    ) == [
        (" MAARIF", "Casablanca", 5, 1.0, True),
        ("Centre", "Rabat", 6, 0.75, False),
        ("Nulle part", None, None, None, False),
    ]


def test_prices_with_extra_zeros_are_rescaled(spark, tmp_path):
    prices = {f"sound {n}": 900_000 + 10_000 * n for n in range(21)}
    prices |= {
        "tenfold": 9_500_000,
        "hundredfold": 101_000_000,
        "merely dear": 4_000_000,
    }
    base = {
        "ville": "Fes",
        "type_bien": "Appartement",
        "transaction": "Vente",
        "surface": 100.0,
    }
    listings = [
        {"annonce_id": key, "prix": price, **base} for key, price in prices.items()
    ]
    data_dir = write_data_dir(tmp_path, {"annonces_clean": listings})
    result_df = salvage.repair_price_magnitudes(spark, data_dir)
    assert_same_rows(
        rows_of(result_df.select("annonce_id", "factor", "repaired_prix")),
        [("tenfold", 10, 950_000), ("hundredfold", 100, 1_010_000)],
    )
