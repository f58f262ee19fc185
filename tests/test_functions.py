"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starprep.functions import csv_fields, derived, parsing, text
from starprep.listings import rules
from starprep.plans.features import price_band, size_band
from tests.support import settings


def apply(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"v {data_type}")
    return dict(df.select("v", column_fn(F.col("v"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_number_requires_decimal_notation(any_mode):
    cases = {
        "3.0": 3.0,
        ".5": 0.5,
        "850e3": 850000.0,
        " 2 ": 2.0,
        "-1E-2": -0.01,
        "+4.": 4.0,
    }
    cases |= dict.fromkeys(["7000d", "72,5", "1 250", "Infinity", "NaN", "1e999"])
    cases |= dict.fromkeys(["", "3\n", "٣", None])
    assert apply(any_mode, parsing.parse_number, cases) == cases


def test_coerce_integer_rounds_half_to_even_and_returns_null_on_overflow(any_mode):
    cases = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "12.7": 13,
        "1e3": 1000,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(["12d", "9223372036854775808", "-1e19"])
    assert apply(any_mode, parsing.coerce_integer, cases) == cases


def test_parse_date_requires_valid_year_month_day(any_mode):
    cases = {
        "2024-1-5": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "0001-1-1": date.min,
    }
    cases |= dict.fromkeys(["2025-02-30", "2025-04", "0000-01-01"])
    cases |= dict.fromkeys(["2024-01-05 ", "2024-01-05T10", None])
    assert apply(any_mode, parsing.parse_date, cases) == cases


def test_parse_date_uses_first_matching_format(spark):
    cases = {
        "17/03/2025": date(2025, 3, 17),
        "20250612": date(2025, 6, 12),
        "hier": None,
    }
    assert (
        apply(spark, lambda v: parsing.parse_date(v, ["d/M/yyyy", "yyyyMMdd"]), cases)
        == cases
    )


def test_parse_date_strict_preserves_nulls_and_raises_on_invalid_dates(any_mode):
    cases = {"2025-3-7": date(2025, 3, 7), None: None}
    assert apply(any_mode, parsing.parse_date_strict, cases) == cases
    with pytest.raises(SparkRuntimeException, match="2025-02-30"):
        apply(any_mode, parsing.parse_date_strict, {"2025-02-30": None})


def test_city_normalization_trims_and_lowercases_but_preserves_accents(spark):
    def standardize_city(city):
        return text.map_aliases(text.normalize_text(city), rules.CITY_ALIASES)

    cases = {
        "\tFÈS\xa0": "Fes",
        " CASA ": "Casablanca",
        "Salé": "salé",
        "a  b": "a  b",
        None: None,
    }
    cases[text.WHITE_SPACE] = ""
    assert apply(spark, standardize_city, cases) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {c for c in map(chr, range(0x10000)) if c.isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_fold_accents_handles_composed_and_decomposed_forms(spark):
    cases = {
        "Fès": "Fes",
        "Fe\N{COMBINING GRAVE ACCENT}s": "Fes",
        "ÉTÉ": "ETE",
        "فاس": "فاس",
    }
    assert apply(spark, text.fold_accents, cases) == cases


def test_classify_keywords_respects_keyword_precedence(spark):
    cases = {"Villa ou APPARTEMENT": "Appartement", "Terrain au village": "Villa"}
    cases |= dict.fromkeys(["x", None])
    assert (
        apply(spark, lambda v: text.classify_keywords(v, rules.TITLE_KEYWORDS), cases)
        == cases
    )


def test_band_upper_bounds_are_inclusive(spark):
    areas = {
        0.0: None,
        80.0: "Petit",
        80.5: "Moyen",
        150.0: "Moyen",
        150.5: "Grand",
        None: None,
    }
    prices = {
        -1: None,
        0: None,
        300_000: "Economique",
        300_001: "Moyen",
        3_000_001: "Luxe",
    }
    assert apply(spark, size_band, areas, "double") == areas
    assert apply(spark, price_band, prices, "long") == prices
    with pytest.raises(ValueError):
        derived.bucketize("v", [0, 2, 1], ["a", "b"])


def test_ratio_rounds_half_to_even_and_handles_division_by_zero(any_mode):
    cases = {2.0: 2, 10.0: 0, 0.0: None, 1e-300: None, None: None}
    assert (
        apply(any_mode, lambda v: derived.rounded_ratio(F.lit(5), v), cases, "double")
        == cases
    )


def test_age_in_years_uses_given_or_current_year(spark):
    cases = {2030: -5, 2000: 25, -(2**63): None}
    assert apply(spark, lambda v: derived.age_in_years(v, 2025), cases, "long") == cases
    assert apply(spark, derived.age_in_years, {2000: 0}, "long") == {
        2000: date.today().year - 2000
    }


def test_split_fields_enforces_strict_csv_quoting(spark):
    cases = {
        "a,,": ["a", "", ""],
        '"a ""b"", c", d': ['a "b", c', " d"],
        '"a\\","",': ["a\\", "", ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    cases |= dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""'])
    assert apply(spark, csv_fields.split_fields, cases) == cases
