"""Test dataset builders. All listings, including their malformed values, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starprep.listings import rules, schema
from starprep.listings.schema import FIELDS

HEADER = ",".join(FIELDS)

_INTEGER_MEASURES = {name for name in schema.MEASURES if name != "surface"}
SCHEMAS = {
    "annonces_raw": to_arrow_schema(schema.RAW),
    "annonces_csv": to_arrow_schema(schema.LINES),
    "annonces_staged": to_arrow_schema(schema.STAGED),
    "annonces_clean": to_arrow_schema(schema.CLEAN),
    "fact_annonces": pa.schema(
        (f.name, pa.int32() if f.name in _INTEGER_MEASURES else f.type)
        for f in to_arrow_schema(schema.FACT)
    ),
    **{
        dim.table: to_arrow_schema(dim_schema)
        for dim, dim_schema in schema.DIMENSION_SCHEMAS.items()
    },
    "ville_aliases": to_arrow_schema(schema.ALIASES),
}

ALIASES = [
    {"spelling": spelling, "ville": city}
    for spelling, city in rules.CITY_ALIASES.items()
]


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir``. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), table_schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


# Maps each field to (typical values, edge cases).
_TEXT_SAMPLES = {
    "date_publication": (
        ["2024-01-15", "2024-2-1", "2024-10-01", "2024-02-29", "2023-12-31"],
        [
            "2025-02-30",
            "2025-04",
            "",
            " 2024-01-15",
            "2024-01-15\n",
            "2024-01-15 10:00:00",
        ]
        + [
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "٢٠٢٤-01-15",
            "12024-01-01",
        ],
    ),
    "titre": (
        [
            "Bel appartement",
            "VILLA avec bureau",
            "Terrain au village",
            "Duplex",
            "Belle affaire",
        ],
        [
            "",
            " ",
            "NA",
            ' "bel" appartement, \\ neuf ',
            "a\r\nb\rc\n",
            "شقة 🏠",
            "# x",
            "null",
        ]
        + ["\xa0BEL APPARTEMENT\t", 'lumineux, "calme" ' * 2000 + "duplex"],
    ),
    "ville": (
        ["Casablanca", "Casablanca", "casa", "Rabat"],
        [
            "\tFÈS\xa0",
            "Fe\N{COMBINING GRAVE ACCENT}s",
            "Salé",
            "",
            "  ",
            "NULL ",
            "Rabbat",
            "ca🏠a",
        ]
        + ["الدار البيضاء", "\N{IDEOGRAPHIC SPACE}rabat\x85", "tnager", "z"],
    ),
    "quartier": (
        ["Maarif", "Maarif", "Maarif", "Agdal"],
        ["maarif", "Unknown", "", "Été", "🏠", "\N{FULLWIDTH TILDE}", "Agdal "],
    ),
    "type_bien": (
        ["Appartement", "Appartement", "Villa", "Terrain"],
        ["terrain", "Riad", ""],
    ),
    "transaction": (["Vente", "Vente", "Location"], ["VENTE", "", "Viager"]),
}
_NUMBER_SAMPLES = {
    "prix": (
        [3000, 30000, 300000, 450000, 820000, 1000000, 1250000, 3000000],
        [
            0,
            -5,
            1,
            30000.5,
            30001.5,
            2e7,
            20000000.5,
            20000001,
            3e10,
            1e19,
            -1e19,
            2.0**63,
        ],
    ),
    "surface": (
        [30, 79.9, 80, 80.1, 95, 150, 150.5],
        [0, -0.0, -10, 29.9, 1e-300, 1e18, 9999],
    ),
    "nb_chambres": ([1, 2, 3, 4], [0, 2.5, 10, 10.5, 11, -1, 1e30]),
    "nb_salles_bain": ([1, 2], [0, 6, 6.5, 7, 1.5]),
    "etage": ([1, 1, 2], [-2.5, 0, 40, 5e9]),
    "annee_construction": ([2010, 2010, 2011], [1900, 2030, 2010.5, 0, -1e19]),
}
_INVALID_NUMBERS = [
    "7000d",
    "72,5",
    "1 250",
    "Infinity",
    "NaN",
    "1e999",
    "",
    ".",
    "0x10",
    "٣",
]
_INVALID_NUMBERS += ["\t3", "3\n"]
_EDGE_CASE_NUMBERS = [" 2 ", ".5", "3.", "+4", "850e3", "1E-2"]
_EDGE_CASE_LINES = [
    "",
    " ",
    ",",
    '""',
    HEADER,
    "short,2024-01-01",
    "long" + ",x" * 13,
    "trailing" + "," * 12,
    "overlong" + "," * 13,
    'unclosed,2024-01-01,"villa',
    'inner,2024-01-01,villa "x",Rabat',
    'after,2024-01-01,"villa"x,Rabat',
    'spaced,2024-01-01, "villa",Rabat',
    'slash,2024-01-01,"a\\",Rabat',
    'quotes,"","""",""""""',
    '"NA",2024-01-01',
    "return,2024-01-01,a\rb,Rabat\r",
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values: list, edge_cases: list, nullable: bool = True):
        draw = self.random.random()
        if nullable and draw < 0.08:
            return None
        return self.random.choice(edge_cases if draw > 0.82 else typical_values)

    def staged(self) -> dict:
        row = {
            name: self.pick(*values)
            for name, values in {**_TEXT_SAMPLES, **_NUMBER_SAMPLES}.items()
        }
        return {
            k: float(v) if k in _NUMBER_SAMPLES and v is not None else v
            for k, v in row.items()
        }

    def raw(self, listing_id: str | None) -> dict:
        row = self.staged()
        for name in _NUMBER_SAMPLES:
            if row[name] is not None:
                use_edge_case = self.random.random() < 0.06
                edge_cases = _INVALID_NUMBERS + _EDGE_CASE_NUMBERS
                row[name] = (
                    self.random.choice(edge_cases) if use_edge_case else str(row[name])
                )
        return {"annonce_id": listing_id, **row}

    def clean(self) -> dict:
        row = {
            name: self.pick(*_TEXT_SAMPLES[name])
            for name in ("titre", "ville", "quartier")
        }
        row |= {
            name: self.pick(*_TEXT_SAMPLES[name], False)
            for name in ("type_bien", "transaction")
        }
        for name, values in _NUMBER_SAMPLES.items():
            value = self.pick(*values, nullable=name in ("etage", "annee_construction"))
            needs_int_cast = value is not None and name != "surface"
            row[name] = int(max(-1e12, min(value, 1e12))) if needs_int_cast else value
        row["surface"] = (
            max(float(row["surface"]), 0.0) if row["surface"] != -10 else -10.0
        )
        day = date(2023, 11, 1) + timedelta(self.random.randrange(120))
        return {**row, "date_publication": self.pick([day], [date(1999, 1, 1)])}

    def listing_id(self) -> str | None:
        """Generate a skewed listing ID: a third of all records share one hot key."""
        if self.random.random() < 1 / 3:
            return "A7"
        return self.pick([f"A{self.random.randrange(300)}"], ["a1", "A1 ", "", "é"])

    def feed(self, count: int) -> list[dict]:
        rows, start = [], datetime(2025, 1, 1)
        for ordinal in self.random.sample(range(-50, 5 * count), count):
            is_duplicate = rows and self.random.random() < 0.15
            row = (
                self.random.choice(rows)
                if is_duplicate
                else self.raw(self.listing_id())
            )
            jitter = self.random.choice([0, 0, 1, -1])
            timestamp = start + timedelta(
                weeks=self.random.randrange(12), microseconds=jitter
            )
            collected_at = self.pick(
                [timestamp], [timestamp, datetime(1969, 12, 31, 23, 30)]
            )
            rows.append(
                {**row, "row_ord": ordinal * 10**9, "collected_at": collected_at}
            )
        return rows

    def csv_line(self) -> str:
        def format_field(text: str | None) -> str:
            if text is None:
                return self.random.choice(["", "NA", '"#N/A"', "-1.#IND"])
            text = text.replace("\n", " ")
            should_quote = "," in text or '"' in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        return ",".join(map(format_field, self.raw(self.listing_id()).values()))

    def deliveries(self) -> list[dict]:
        headers = {
            "a 1+%.csv": HEADER,
            "a!.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
            "Z.csv": "id,date",
            "b.csv": "",
        }
        rows = [{"file_name": "header_only.csv", "line_no": 1, "line_text": HEADER}]
        for name, header in headers.items():
            body = _EDGE_CASE_LINES + [self.csv_line() for _ in range(60)]
            self.random.shuffle(body)
            rows += [
                {"file_name": name, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate([header, *body], start=1)
            ]
        return self.random.sample(rows, len(rows))

    def star(self, count: int) -> dict[str, list[dict]]:
        offsets = (0, 1, 89, 90, 91, 200, 365, 366, 400, 455)
        days = [date(2022, 11, 1) + timedelta(offset) for offset in offsets]
        dimension_rows = {
            schema.DIM_DATE: [(d, d.year, d.month, (d.month + 2) // 3) for d in days]
            + [(None, None, None, None), (None, 2022, 1, 1)],
            schema.DIM_LOCATION: [
                ("Casablanca", "Maarif"),
                (" casa", "Maarif"),
                ("Rabat", "Agdal"),
            ]
            + [("Rabat", None), ("Rabat", None), (None, None), ("Salé", "Unknown")],
            schema.DIM_BIEN: [
                ("Appartement", "Petit"),
                ("Appartement", "Moyen"),
                ("Villa", None),
            ]
            + [(None, "Grand")],
            schema.DIM_TRANSACTION: [("Vente", "Moyen"), ("Location", "Economique")]
            + [("Vente", None), ("Vente", "Luxe"), (None, "luxe")],
        }
        tables = {
            dim.table: [
                {dim.key: key, **dict(zip(dim.attributes, row))}
                for key, row in enumerate(rows, 5)
            ]
            for dim, rows in dimension_rows.items()
        }

        def make_fact_row(index: int) -> dict:
            foreign_keys = {
                dim.key: self.pick([5, 5, *range(5, 5 + len(rows))], [5, 6, -1, 40])
                for dim, rows in dimension_rows.items()
            }
            return {
                **{
                    name: self.pick([1, 2, 3], [0, -1])
                    for name in schema.ROOMS_AND_FLOOR
                },
                "annonce_id": (
                    ["é🏠", "A200 "][index] if index < 2 else f"A{index + 150}"
                ),
                "prix": self.pick(_NUMBER_SAMPLES["prix"][0], [0, -5, 2**31 - 1]),
                "surface": self.pick([80.0, 100.0, 150.5], [0.0, -10.0, 1e-30]),
                "prix_m2": self.pick(
                    [3000, 4500, *range(9000, 9030)], [0, -7, 2**31 - 1]
                ),
                "age_bien": self.pick([0, 9, 10, 25], [-2, -10, -(2**31)]),
                **foreign_keys,
            }

        return {
            **tables,
            "fact_annonces": [make_fact_row(index) for index in range(count)],
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with hot keys, ties, nulls, boundary values and malformed text."""
    generator = _DataGenerator(seed)

    def make_listings(row_factory, count: int) -> list[dict]:
        ordinals = generator.random.sample(range(10 * count), count)
        return [
            {"annonce_id": f"A{n}", **row_factory(), "row_ord": ordinal}
            for n, ordinal in enumerate(ordinals)
        ]

    return {
        "annonces_raw": generator.feed(600),
        "annonces_csv": generator.deliveries(),
        "annonces_staged": make_listings(generator.staged, 260),
        "annonces_clean": make_listings(generator.clean, 400),
        "ville_aliases": ALIASES,
        **generator.star(500),
    }
