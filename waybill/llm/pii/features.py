"""Extract classifier features from a PII candidate's format and surrounding context."""

from __future__ import annotations

import math
import re
from collections import Counter

from waybill.llm.pii.spans import KINDS, Span, extract_digits, is_octet, passes_luhn

# Context words that indicate each PII kind, in English, German, French and Spanish.
_CUES = {
    "email": "mail email contact write reach reply kontakt courriel correo",
    "ip": "ip ipv host client address login connected from adresse dirección",
    "card": "card visa mastercard amex credit debit paid karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax ring telefon handy téléphone teléfono móvil",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "token key secret password bearer auth authorization passwort clave",
}
# Context words that indicate a non-PII value with a similar format.
_HARMLESS_CUES = """
    order invoice isbn ean sku part serial tracking ticket ref version build release section commit checksum sha md
    digest uuid id date time timestamp total price population scores pages visit website hosted file image
"""
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_HARMLESS_WORDS = frozenset(_HARMLESS_CUES.split())

# 34 characters plus the spaces between groups of four.
_MAX_IBAN_LENGTH = 42
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 5
_FORMAT_PATTERNS = tuple(
    map(
        re.compile,
        (
            r"(?:19|20)\d\d[ ./-]+(?:[01]?\d[./-]|(?:19|20)\d\d$)|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d",
            r"[+(0]",
            r"(?:\+?1[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}$",
            r"[0-9A-Fa-f]+$",
            r"eyJ[\w-]++\.|-----BEGIN ",
            r"[a-z]{2,4}[_-](?:[a-z]{4}_)?[A-Za-z0-9]{16}",
            r"(?i).*[\[({ ](?:dot|\.)[\])} ]",
            r"(?i).*[\[({]at[\])}]",
            r"(?i).*\.(?:png|jpe?g|gif|svg|js|html?)$",
        ),
    )
)


def span_features(text: str, span: Span) -> list[float]:
    """Return a fixed-length feature vector for a candidate span."""
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(text[span.start : span.end]),
        *_context_features(text, span),
    ]


def iban_remainder(iban: str) -> int:
    """Compute the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    normalized = re.sub("[^0-9A-Z]", "", iban)
    return (
        int(
            "0"
            + "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
    )


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    digit_groups = re.findall("[0-9]+", value) or [""]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        int(digits[:1] or -1),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        max(map(len, digit_groups)),
        all(map(is_octet, digit_groups)),
        passes_luhn(digits),
        len(value) <= _MAX_IBAN_LENGTH and iban_remainder(value) == 1,
        *map(value.count, " .-:/@"),
        *(bool(pattern.match(value)) for pattern in _FORMAT_PATTERNS),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    contexts = re.findall(r"[^\W\d_]+", before.lower())[::-1], re.findall(
        r"[^\W\d_]+", after.lower()
    )
    return [
        *(
            _cue_distance(words, cues)
            for words in contexts
            for cues in (_CUE_WORDS[span.kind], _HARMLESS_WORDS)
        ),
        before.rstrip(" \"'").endswith(("=", ":")),
        # An adjacent digit indicates that the candidate is part of a longer value.
        before.rstrip(" ().-")[-1:].isdigit(),
        after.lstrip(" ().:-")[:1].isdigit(),
    ]


def _cue_distance(words: list[str], cues: frozenset[str]) -> int:
    """Return the number of words before the nearest cue word, capped at ``_CONTEXT_WORDS``."""
    return next(
        (index for index, word in enumerate(words[:_CONTEXT_WORDS]) if word in cues),
        _CONTEXT_WORDS,
    )
