"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return bool(match["rest"])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match["rest"]) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_digits(match[0])) <= 15


# The ``rest`` group is optional so that the regex consumes a long non-address run in one match
# instead of retrying from every character in the run.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+(?P<rest>(\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# Every valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each pattern that pass validation, ordered by kind and start.

    Invalid matches are dropped without retrying their substrings. Different kinds may overlap.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
