"""Synthetic training sentences for the default PII tagger.

Sentences mix random values in common PII formats with hard negatives. No value comes from a real
person. Teams that have their own annotated texts should train on those as well.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from starprep.llm.pii_patterns import KINDS, Span, iban_remainder, is_card

# In a template, each wildcard expands to a random character and each {placeholder} to a random value.
_WILDCARDS = {
    "#": string.digits,
    "§": "23456789",
    "¤": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "~": string.ascii_letters + string.digits,
    "¬": string.ascii_letters,
    "¶": string.ascii_uppercase,
    "ª": "abcdef",
}

# Maps each PII kind to pairs of (context prefixes, value templates).
_FORMATS = {
    "email": [
        (
            ["", "", "mail ", "write to ", "E-Mail: ", "contact "],
            [
                "{word}@{word}.com",
                "{word}.{word}@{word}.org",
                "{word}.##@{word}#.{word}.com",
                "{word}_{word}#@{word}-{word}.co.uk",
                "{word}é{word}.##@{word}.fr",
                "{word} [at] {word} [dot] com",
                "{word}.{word}(at){word}.de",
                "{word}[at]{word}[dot]net",
                "{word} (at) {word} (dot) org",
                "{word} [at] {word}.es",
            ],
        )
    ],
    "ip": [
        (
            ["", "", "from ", "IP ", "host "],
            [
                "{octet}.{octet}.{octet}.{octet}",
                "2001:db8:¤¤¤¤::¤¤¤:¤¤",
                "fe80::¤¤¤:¤¤¤¤:¤¤¤¤",
                "2001:0db8:¤¤¤¤:¤¤¤¤:¤¤¤¤:¤¤¤¤:¤¤¤¤:¤¤¤¤",
                "fdªª:ªªªª::ªªªª",
                "{ipv6}",
            ],
        )
    ],
    "card": [
        (
            ["", "", "card ", "Visa ", "paid with "],
            [
                "#" * 16,
                "#" * 15,
                "#" * 13,
                "#### #### #### ####",
                "####-####-####-####",
            ],
        ),
        (["card ", "Visa "], ["####.####.####.####"]),
    ],
    "phone": [
        (
            ["", "", "call ", "Tel. ", "phone: ", "fax "],
            [
                "+1 (§##) ###-####",
                "+1-§##-###-####",
                "+§# ## #### ####",
                "+§# # ## ## ## ##",
                "+§###########",
                "(§##) ###-####",
                "§##-###-####",
                "§##.###.####",
                "1-8##-###-####",
            ],
        ),
        (
            [
                "call ",
                "Tel. ",
                "tél : ",
                "Telefon ",
                "teléfono ",
                "phone: ",
                "mobile ",
                "fax ",
            ],
            [
                "0# ## ## ## ##",
                "0#.##.##.##.##",
                "0## #######",
                "0#### ######",
                "§## ### ###",
            ],
        ),
    ],
    "iban": [(["", "IBAN ", "account "], ["{iban}", "{spaced_iban}"])],
    "national_id": [
        (["", "SSN ", "social security number "], ["§##-##-####"]),
        (["SSN ", "SSN: ", "passport number "], ["§########"]),
    ],
    "secret": [
        (
            [
                'token = "',
                "api_key=",
                'password: "',
                "secret = '",
                "Bearer ",
                "access_token: ",
            ],
            [
                "¤" * 32,
                "¤" * 40,
                "¤" * 64,
                "#" + "~" * 15,
                "#" + "~" * 23,
                "#" + "~" * 39,
            ],
        ),
        (
            ["", "key ", "export KEY="],
            ["AKIA#" + "^" * 15, "ghp_#" + "~" * 35, "sk-#" + "~" * 31],
        ),
        (
            [
                'token = "',
                "api_key=",
                'password: "',
                "secret = '",
                "Bearer ",
                "access_token: ",
            ],
            ["¬" * 16, "¬" * 24, "¬" * 40],
        ),
        (
            ["", "key ", "export KEY="],
            ["AKIA" + "¶" * 16, "ghp_" + "¬" * 36, "sk-" + "¬" * 32],
        ),
        (
            ['password: "', 'password = "', "password=", "secret = '", 'passphrase: "'],
            [
                "{word}{word}",
                "{word}{word}{word}",
                "{Word}{Word}{Word}",
                "{word}-{word}-{word}",
            ],
        ),
    ],
    "name": [
        (
            [
                "Mr. ",
                "Mrs. ",
                "Ms ",
                "Dr. ",
                "Prof. ",
                "Herr ",
                "Frau ",
                "Mme ",
                "Sra. ",
            ]
            + ["name is "],
            ["{Word}", "{Word} {Word}", "{Word} {Word}-{Word}"]
            + ["{Accented}", "{Accented} {Word}", "{Accented} {Accented}"],
        )
    ],
}
_HARD_NEGATIVES = [
    (
        [
            "",
            "",
            "",
            "in ",
            "on ",
            "page ",
            "order ",
            "version ",
            "total ",
            "about ",
            "call ",
        ],
        [
            "#",
            "##",
            "###",
            "19##",
            "20##",
            "#####",
            "########",
            "#" * 10,
            "#" * 13,
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "#" * 22,
            "20##-0#-##",
            "##/##/19##",
            "##.##.20##",
            "19##-20##",
            "###-###",
            "##:##",
            "##:##:##",
            "#.#",
            "#.##.#",
            "v#.#.##",
            "#,###,###.##",
            "$##.##",
            "##%",
            "+#.#",
            "+## ###",
            "(19##)",
            "[##]",
            "## ## ## ##",
            "### ### ###",
            "978-#-##-######-#",
            "§§§#.#.###.##",
            "{octet}.9##.{octet}.{octet}",
            "{word}##",
            "{word}#{word}",
            "{word}-##",
            "{word}_######",
            "{Word}#",
            "^^^-####",
            "@{word}",
            "{word}@{word}",
            "{word}.com/{word}/####",
            "{word}#.{word}",
            "#x#",
            "##th",
            "¤¤¤¤¤¤¤¤-¤¤¤¤-4¤¤¤-¤¤¤¤-¤¤¤¤¤¤¤¤¤¤¤¤",
        ],
    ),
    (
        ["", "commit ", "sha256: ", "checksum ", 'id = "'],
        ["#" + "¤" * n for n in (6, 31, 39, 63)],
    ),
    (
        [
            "password ",
            "token ",
            "secret ",
            "key ",
            "bearer ",
            "account ",
            "name ",
            "name is ",
        ],
        ["{common}", "{word}", "{common} {Word}", "{word} {word}"],
    ),
    (
        ["", "is ", '"', 'said: "', 'title = "', "mode = '", "lang=", "note: "],
        [
            "{word}",
            "{word}{word}",
            "{word}-{word}-{word}",
            "{Word} {Word}",
            "{Accented}",
            "¶¶¶¶",
        ],
    ),
]
_COMMON_WORDS = (
    "the of and to in is for with that on de la que et le und der die en el".split()
)
_ALPHABETS = ["éèçñöüáíåøłšžanerlo", "абвгдеиклмнопрст", "αβγδεικλμνοπρτ"]
_IBAN_FORMATS = {
    "DE": "#" * 18,
    "FR": "#" * 23,
    "ES": "#" * 20,
    "BE": "#" * 12,
    "GB": "¶" * 4 + "#" * 14,
    "NL": "¶" * 4 + "#" * 10,
    "IT": "¶" + "#" * 22,
    "MT": "¶" * 4 + "#" * 5 + "^" * 18,
}


def generate_synthetic_examples(
    count: int = 3_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. The output is deterministic for a given ``seed``."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind = rng.choice(KINDS) if rng.random() < 0.55 else None
            groups = _FORMATS.get(kind, _HARD_NEGATIVES)
            prefixes, templates = rng.choices(
                groups, [len(templates) for _, templates in groups]
            )[0]
            prefix = rng.choice(prefixes)
            value = _generate_value(rng, rng.choice(templates), kind)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            text += (
                prefix
                + value
                + closing_quote
                + rng.choice([" ", " ", " ", ", ", ". ", "! ", "\n"])
            )
        yield f"{text}{_generate_filler(rng)}{_generate_prose(rng)}".rstrip(), spans


def _generate_value(rng: Random, template: str, kind: str | None) -> str:
    """Generate a value from ``template`` that passes card validation only if ``kind`` is "card"."""
    while True:
        parts = []
        for literal, placeholder, _, _ in string.Formatter().parse(template):
            parts += [rng.choice(_WILDCARDS.get(char, char)) for char in literal]
            parts.append(_fill_placeholder(rng, placeholder) if placeholder else "")
        value = "".join(parts)
        if is_card(value) == (kind == "card"):
            return value


def _fill_placeholder(rng: Random, name: str) -> str:
    if name == "octet":
        return str(rng.randrange(256))
    if name == "ipv6":
        groups = [f"{rng.getrandbits(16):x}" for _ in range(rng.randint(3, 7))]
        split_index = rng.randrange(1, len(groups))
        return f"{':'.join(groups[:split_index])}::{':'.join(groups[split_index:])}"
    if name == "common":
        return rng.choice(_COMMON_WORDS)
    if name == "Accented":
        return "".join(
            rng.choices(rng.choice(_ALPHABETS), k=rng.randint(2, 12))
        ).title()
    if name.endswith("iban"):
        country, template = rng.choice(list(_IBAN_FORMATS.items()))
        account = "".join(rng.choice(_WILDCARDS[char]) for char in template)
        iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
        chunks = [iban[start : start + 4] for start in range(0, len(iban), 4)]
        return iban if name == "iban" else " ".join(chunks)
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
    return word.title() if name == "Word" else word


def _generate_filler(rng: Random) -> str:
    choices = [
        *rng.sample(_COMMON_WORDS, 3),
        *[_fill_placeholder(rng, name) for name in ("word", "Word") * 2],
    ]
    return "".join(f"{word} " for word in rng.sample(choices, rng.randrange(4)))


def _generate_prose(rng: Random) -> str:
    """Generate a few PII-free words with punctuation, starting with a common word. May be empty."""
    parts = [_fill_placeholder(rng, "common")]
    for name in rng.choices(["common", "word", "Word", "Accented"], k=rng.randrange(6)):
        word = "".join(
            _fill_placeholder(rng, name) for _ in range(rng.choice([1, 1, 1, 2, 3]))
        )
        punctuation = rng.choice(string.punctuation) * rng.randint(1, 3)
        parts.append(
            rng.choice([" ", " ", " ", " ", ", ", ". ", ".\n", f"{punctuation} "])
        )
        parts.append(word.upper() if rng.random() < 0.1 else word)
    return "".join(parts) + rng.choice(["", "."]) if len(parts) > 1 else ""
