"""Regex detection of structured PII: email and IP addresses, card and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not affect what matches. They avoid rescanning a long run at every character.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# PII kind -> (required substring used as a prefilter, regex, match validator).
_RULES = {
    "email": ("@", regex.compile(_EMAIL_PATTERN), bool),
    "ip": (".", regex.compile(_IP_PATTERN), _is_ip),
    "card": ("", regex.compile(_CARD_PATTERN), _is_card),
    "phone": ("+", regex.compile(_PHONE_PATTERN), _is_phone),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation.

    Spans are sorted by start, then in ``PATTERN_KINDS`` order. Different kinds may overlap.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _RULES.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
