"""PII span types and rule-based detection of well-formed PII, which is redacted regardless of model score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

# Prefilter: every base span contains at least one of these characters.
BASE_TRIGGER = "[0-9@]"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind and possessive quantifiers avoid quadratic time on long digit runs without changing the matches.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length represents a value of at most 255."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the valid, leftmost non-overlapping matches of each base kind. Invalid matches are not retried."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        if all(map(is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each "@", since matching at every position is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1
