"""Regex rules that normalise seller-entered numbers and dates. Input must be lower case.

Ambiguous values such as ``3+``, ``2010-2012`` and ``1,250`` have no rule.
A single dot before three digits is a thousands separator when followed by a unit, as in
``850.000 DH``, and a decimal point when followed by a multiplier, as in ``1.250M``.
"""

from __future__ import annotations

from starprep.listings.rules import RENTAL, SALE

ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

# Patterns for French month names and number words, in ascending order of value.
_MONTHS = (
    "janvier",
    "f[ée]vrier",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "ao[ûu]t",
    "septembre",
    "octobre",
    "novembre",
    "d[ée]cembre",
)
_NUMBER_WORDS = (
    "aucune?",
    "une?",
    "deux",
    "trois",
    "quatre",
    "cinq",
    "six",
    "sept",
    "huit",
    "neuf",
)

_SEPARATOR_REPLACEMENTS = {
    r"(?<=\d)\h(?=\d{3}(?!\d))": "",  # 1 250 000
    r"\A(\d{1,3})\.(\d{3})\.(\d{3})(?![\d.])": "$1$2$3",  # 1.250.000
    r"\A([1-9]\d{0,2})\.(\d{3})(?=,\d| ?(?:mad|d|m[²2]))": "$1$2",  # 850.000 DH
    r"\A(\d+),(\d{1,2})(?![\d,])": "$1.$2",  # 72,5
}
_ROOM_REPLACEMENTS = {
    rf"\A{word}\z": str(count) for count, word in enumerate(_NUMBER_WORDS)
}

NUMBER_REPLACEMENTS = {
    "prix": {
        **_SEPARATOR_REPLACEMENTS,
        r"(?<=[\dkm]) ?(?:mad|dirhams?|dhs?|d)\z": "",  # 850000 DH
        r"(?<=\d) ?k\z": "e3",  # 850k
        r"(?<=\d) ?m\z": "e6",  # 1.2M
    },
    "surface": {
        **_SEPARATOR_REPLACEMENTS,
        r"(?<=\d) ?m[²2]\z": "",
        r"(?<=\d) ?ha\z": "e4",
    },
    "nb_chambres": _ROOM_REPLACEMENTS,
    "nb_salles_bain": _ROOM_REPLACEMENTS,
    "etage": {
        r"\A(?:rdc|rez.de.chauss[ée]e)\z": "0",
        r"(?<=\d) ?(?:er|[èe]me|e)(?: étage)?\z": "",
    },
    "annee_construction": {},
}

DATE_REPLACEMENTS = {
    r"\A(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",  # 20250612
    r"(?<=\d)[ t]\d\d:\d\d(?::\d\d)?\z": "",  # 2025-05-09 14:30:00
    **{
        rf"(?<=\d)(?:er)? {name} ": f"/{month}/"
        for month, name in enumerate(_MONTHS, 1)
    },
    r"\A(\d\d?)[/.](\d\d?)[/.](\d{4})\z": "$3-$2-$1",  # 17/03/2025 (day first)
}

# Dates expressed relative to the record's collection date.
RELATIVE_DATE_REPLACEMENTS = {
    r"\Aaujourd['’]hui\z": "il y a 0 jours",
    r"\Ahier\z": "il y a 1 jour",
    r"\Aavant-hier\z": "il y a 2 jours",
}
DAYS_AGO_PATTERN = r"\Ail y a (\d{1,4}) jours?\z"

# Title patterns for area ("98 m²"), district ("... - Agdal réf. 12") and transaction type.
TITLE_AREA_PATTERN = r"(?:^|\h)([1-9]\d{0,2}(?:[\h.]\d{3}){1,2}|[1-9]\d{0,5})\h?m[²2]"
# A number after these prefixes may be an identifier or the area's thousands: "lot 2 150 m²".
_NUMBER_PREFIX_PATTERN = r"(?:[ée]tage|\b(?:lot|bloc|tranche|n°|r[ée]f\.?))"
TITLE_AMBIGUOUS_AREA_PATTERN = _NUMBER_PREFIX_PATTERN + r"\h?\d{1,3}\h[1-9]\d\d\h?m[²2]"
TITLE_DISTRICT_PATTERN = r" - ([^-]+?)(?: réf\. [0-9]+)?$"
TITLE_TRANSACTIONS = {"à louer": RENTAL, "à vendre": SALE}
