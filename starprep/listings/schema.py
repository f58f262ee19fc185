"""Schemas for every layer, from the raw feed to the star schema.

Column names are French: annonce is a listing, titre its title, ville a city, quartier a district,
bien a property, prix a price in dirhams, surface an area in square metres, chambres bedrooms,
salles de bain bathrooms and etage the floor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starprep.operators.dimensions import Dimension, StarSpec

ID = "annonce_id"
DATE = "date_publication"
ORDER = "row_ord"
DATE_ORDER = "date_order"
COLLECTED = "collected_at"

LABELS = ("titre", "ville", "quartier", "type_bien", "transaction")
ROOMS_AND_FLOOR = ("nb_chambres", "nb_salles_bain", "etage")
NUMBERS = ("prix", "surface", *ROOMS_AND_FLOOR, "annee_construction")
INTEGER_COLUMNS = ("prix", *ROOMS_AND_FLOOR, "annee_construction")
DETAILS = (DATE, *LABELS, *NUMBERS)
FIELDS = (ID, *DETAILS)

CALENDAR = ("annee_publication", "mois_publication", "trimestre_publication")
MEASURES = ("prix", "surface", "prix_m2", *ROOMS_AND_FLOOR, "age_bien")

DIM_DATE = Dimension("dim_date", "date_id", (DATE, *CALENDAR))
DIM_LOCATION = Dimension("dim_location", "location_id", ("ville", "quartier"))
DIM_BIEN = Dimension("dim_bien", "bien_id", ("type_bien", "categorie_surface"))
DIM_TRANSACTION = Dimension(
    "dim_transaction", "transaction_id", ("transaction", "categorie_prix")
)
STAR = StarSpec(
    "fact_annonces", ID, MEASURES, (DIM_DATE, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
)


def columns(data_type: DataType, *names: str) -> list[StructField]:
    """Return a ``StructField`` of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def _numbers(names: Sequence[str], integer_type: DataType) -> list[StructField]:
    return [
        StructField(name, DoubleType() if name == "surface" else integer_type)
        for name in names
    ]


TEXT_FIELDS = StructType(columns(StringType(), *FIELDS))
STAGED_FIELDS = StructType(
    columns(StringType(), ID, DATE, *LABELS) + columns(DoubleType(), *NUMBERS)
)
CLEAN_FIELDS = StructType(
    columns(StringType(), ID)
    + columns(DateType(), DATE)
    + columns(StringType(), *LABELS)
    + _numbers(NUMBERS, LongType())
)
FEATURES = StructType(
    CLEAN_FIELDS.fields
    + columns(LongType(), "prix_m2", "age_bien")
    + columns(StringType(), "categorie_prix", "categorie_surface")
    + columns(IntegerType(), *CALENDAR)
)

_ORDER = columns(LongType(), ORDER)
RAW = StructType([*_ORDER, *TEXT_FIELDS, *columns(TimestampNTZType(), COLLECTED)])
STAGED = StructType([*STAGED_FIELDS, *_ORDER])
CLEAN = StructType([*CLEAN_FIELDS, *_ORDER])
CLEAN_BY_DATE = StructType([*CLEAN_FIELDS, *columns(DecimalType(26), DATE_ORDER)])
LINES = StructType(
    columns(StringType(), "file_name")
    + columns(LongType(), "line_no")
    + columns(StringType(), "line_text")
)
ALIASES = StructType(columns(StringType(), "spelling", "ville"))

# Measures are written as 64-bit types so that cleaned values cannot overflow.
FACT = StructType(
    columns(StringType(), ID)
    + _numbers(MEASURES, LongType())
    + columns(LongType(), *STAR.foreign_keys)
)

DIMENSION_SCHEMAS = {
    DIM_DATE: StructType(
        columns(LongType(), DIM_DATE.key)
        + columns(DateType(), DATE)
        + columns(IntegerType(), *CALENDAR)
    ),
    **{
        dim: StructType(
            columns(LongType(), dim.key) + columns(StringType(), *dim.attributes)
        )
        for dim in (DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
    },
}
