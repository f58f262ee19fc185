"""Business rule constants for Moroccan property listings."""

from __future__ import annotations

from datetime import timedelta
from math import inf

from starprep.listings.schema import ROOMS_AND_FLOOR
from starprep.operators.impute import MedianFill, ModeFill
from starprep.operators.rows import Limit

# Maps lower-case spellings to canonical city names. Used when no alias table is provided.
CITY_ALIASES = {
    "agadir": "Agadir",
    "casa": "Casablanca",
    "casablanca": "Casablanca",
    "fes": "Fes",
    "fès": "Fes",
    "kenitra": "Kenitra",
    "marrakech": "Marrakech",
    "meknes": "Meknes",
    "meknès": "Meknes",
    "oujda": "Oujda",
    "rabat": "Rabat",
    "tanger": "Tanger",
    "tetouan": "Tetouan",
    "tétouan": "Tetouan",
}

# Property types, in order of precedence when matching titles.
PROPERTY_TYPES = ("Appartement", "Villa", "Bureau", "Terrain", "Duplex")
TITLE_KEYWORDS = {name.lower(): name for name in PROPERTY_TYPES}
LAND = "Terrain"

# A missing transaction type is inferred as a rental up to this price, and as a sale above it.
RENTAL, SALE = "Location", "Vente"
MAX_RENT = 30_000

# Sellers enter 0 or 1 as a placeholder for an undisclosed price.
MAX_PLACEHOLDER_PRICE = 1

# Imputation rules: fill nulls in each column with the mode or median of the group.
DISTRICT_FILL = ModeFill("quartier", ("ville",), default="Unknown")
ROOM_FILLS = tuple(MedianFill(name, ("type_bien",)) for name in ROOMS_AND_FLOOR)
YEAR_FILL = MedianFill("annee_construction", ("ville", "type_bien"))
GROUP_FILLS = (DISTRICT_FILL, *ROOM_FILLS, YEAR_FILL)

# Outliers in these columns are only reported. Listings are dropped only for violating LIMITS.
OUTLIER_COLUMNS = ("prix", "surface", "nb_chambres", "nb_salles_bain")
LIMITS = {
    "surface": Limit(at_least=30),
    "nb_chambres": Limit(at_most=10),
    "nb_salles_bain": Limit(at_most=6),
    "prix": Limit(at_most=20_000_000),
}
UPPER_LIMITS = {
    name: limit for name, limit in LIMITS.items() if limit.at_most is not None
}

# Band edges and labels. Rentals and sales use the same price bands.
PRICE_EDGES = (0, 300_000, 1_000_000, 3_000_000, inf)
PRICE_LABELS = ("Economique", "Moyen", "Haut Standing", "Luxe")
SIZE_EDGES = (0, 80, 150, inf)
SIZE_LABELS = ("Petit", "Moyen", "Grand")

# A listing not observed for longer than this is considered delisted.
MAX_INACTIVITY = timedelta(days=14)
