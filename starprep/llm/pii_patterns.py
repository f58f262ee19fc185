"""Pattern-based PII detection. All searches run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range ``[start, end)`` of a text, in code point offsets."""

    kind: str
    start: int
    end: int


def in_reading_order(span: Span) -> tuple[int, int, int]:
    """Return a sort key that orders spans by start, then position in `KINDS`, then end."""
    return span.start, KINDS.index(span.kind), span.end


def find_base_spans(text: str) -> set[Span]:
    """Find the leftmost non-overlapping matches of each base kind and drop the invalid ones.

    An IP address needs four octets up to 255, a card number 12 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 9 to 15 digits. Spans of different kinds may overlap.
    """
    spans = set(_find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *numeric_run.span())
            spans.update(
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of ``text``."""
    return _NOT_DIGITS.sub("", text)


def is_card(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        12 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces; a valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each ``@`` to avoid rescanning long words."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
