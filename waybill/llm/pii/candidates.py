"""Regex-based PII candidate generation. The patterns are tuned for recall, and their spans may overlap."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import to_strings
from waybill.llm.pii.spans import Span


class _CandidateGenerator(NamedTuple):
    kind: str
    # Cheap prefilter that Arrow evaluates on a whole batch. It must match every text that the full pattern matches.
    trigger: str
    # Quantifiers are either bounded, or possessive and tried from one position only, to keep matching linear-time.
    pattern: str


_MAILBOX = r"(?<![\w.%+-])[\w.%+-]{1,64}"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_GENERATORS = (
    _CandidateGenerator("email", "@", _MAILBOX + r"@[\w-]{1,63}(?:\.[\w-]{1,63}){1,5}"),
    _CandidateGenerator(
        "email",
        rf"(?i){_OBFUSCATED_AT}[^ .\n]+{_OBFUSCATED_DOT}\S",
        rf"(?i){_MAILBOX}{_OBFUSCATED_AT}[\w-]{{1,63}}(?:{_OBFUSCATED_DOT}[\w-]{{1,63}}){{1,5}}",
    ),
    _CandidateGenerator(
        "ip",
        r"\d\[?\.\]?\d+\[?\.",
        r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?!\w)",
    ),
    _CandidateGenerator(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    ),
    _CandidateGenerator("card", r"\d{13}", r"(?<!\w)[0-9]{13,19}(?!\w)"),
    _CandidateGenerator(
        "card",
        r"\d{4}[ .-]\d{4}",
        r"(?<!\w)[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{3,4})?(?!\w)",
    ),
    _CandidateGenerator(
        "phone",
        r"\d[\d ()./-]{5}",
        r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,18}[0-9](?!\w)",
    ),
    _CandidateGenerator(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<![\w(])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)",
    ),
    _CandidateGenerator(
        "iban",
        r"[A-Z]{2}\d{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    _CandidateGenerator(
        "ssn",
        r"\d{3}[ -]?\d{2}[ -]?\d{4}",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
    ),
    _CandidateGenerator(
        "secret",
        r"[\w+/-]{20}",
        r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+",
    ),
    _CandidateGenerator("secret", "eyJ", r"(?a)(?<![\w-])eyJ[\w-]++(?:\.[\w-]++){2}"),
    _CandidateGenerator(
        "secret",
        "PRIVATE KEY",
        rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}",
    ),
)


def matching_rows(texts: pa.Array, pattern: str) -> dict[int, str]:
    """Return the texts that contain a match for ``pattern``, keyed by row index."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return dict(zip(rows.tolist(), to_strings(texts.take(rows))))


def generate_candidates(texts: pa.Array) -> dict[tuple[int, Span], str]:
    """Return a mapping from each distinct candidate's row index and span to the full text of its row."""
    return {
        (row, Span(kind, *match.span())): text
        for kind, trigger, pattern in _GENERATORS
        for row, text in matching_rows(texts, trigger).items()
        for match in re.finditer(pattern, text)
    }
