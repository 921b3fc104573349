"""Synthetic training data for the default detector: sentences with labelled PII, and hard negatives that resemble it.

All values are randomly generated, not taken from real people. For best results on a specific corpus, train a detector
on labelled texts from that corpus.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from waybill.llm.pii.features import iban_remainder
from waybill.llm.pii.spans import Span, extract_digits, passes_luhn

# Each entry has a kind (None for non-PII), value templates, and phrases that may precede the value. In a template, "#"
# is a digit, "%" a hex digit, "*" a letter or digit, "&" a base64 character, "~" a word and "^" a number below 256;
# "{n}" repeats the previous character n times, and a trailing "?" is an invalid Luhn check digit.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "~@~.com|~.~@~.org|~##@~.~.net|é~@~.fr|~ü~@~.de",
        "|email:|write to|Kontakt:|correo",
    ),
    (
        "email",
        "~ [at] ~ [dot] com|~(at)~.org|~ at ~ dot net|~.~[at]~.de|~ @ ~.com",
        "|email|contact|reach me:",
    ),
    ("email", "~ at ~.com|~.~ at ~.org", "email:|mail|write to"),
    (None, "~ at ~.com|~ at www.~.org|~ at #.##|~ at ~.html", "|visit|website|hosted"),
    (None, "~@2x.png|~@#.#.##", "|image|file|version"),
    (
        "ip",
        "^.^.^.^|^[.]^[.]^[.]^|2001:db8:%{4}::%{3}|%{4}:%{4}:%{3}:%{4}:%%:%{4}:%{4}:%{4}",
        "|IP|client|login from",
    ),
    (None, "#.#.#.#|#.##.#.###", "version|release|section|build"),
    (None, "3##.^.9##.^|1#:##:##|0#:##:##:##", "|time"),
    (
        "card",
        "4#{15}|5#{15}|37#{13}|4### #### #### ####|5###-####-####-####|4###.####.####.####",
        "|card|paid by Visa",
    ),
    (
        "card",
        "6#{15}|6### #### #### ####|34## ###### #####",
        "credit card:|Kreditkarte|carte|tarjeta",
    ),
    (
        None,
        "#{13}|#{16}|#{18}|####-####-####-####",
        "order|tracking number|serial|EAN|invoice",
    ),
    (
        None,
        "#{15}?|4#{14}?|5#{14}?|6#{14}?|37#{12}?|4### #### #### ###?|5###-####-####-###?|#{12}?|#{18}?",
        "",
    ),
    (None, "1#{12}|1#{15}|1#{18}|19## 19## 20## 20##", "|timestamp"),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####|+## ## #{7}|0# ## ## ## ##",
        "|call|tel.",
    ),
    (
        "phone",
        "0### #{6}|0##/#{7}|###-####|#{10}|6## ### ###",
        "phone:|Telefon|mobile|fax|teléfono|call me on",
    ),
    (
        None,
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|19## - 19##|20##-1#-0# 1#",
        "|date|on|since",
    ),
    (
        None,
        "#{7}|#{8}|#{10}|# ### ###|#.#{7}|#####.##|## ## ## #|# # # # #|###-####",
        "|total|order|population|ref",
    ),
    (None, "978-#-###-#####-#|###-###-####", "ISBN|part|SKU|ticket"),
    (
        "iban",
        "DE00#{18}|DE00 #### #### #### #### ##|FR00#{23}|ES00 #### #### #### #### ####",
        "|IBAN|account|Konto",
    ),
    (None, "AB#{12}|RX#{18}|XK## #### ####", "|serial|tracking|part"),
    ("ssn", "###-##-####", "|SSN|social security number"),
    ("ssn", "#{9}|### ## ####", "SSN:|social security|taxpayer"),
    (None, "#{9}", "|order|id|population"),
    (
        "secret",
        "%{32}|%{40}|%{64}|#*{23}|*{19}#*{20}",
        'token = "|api_key=|password: |Bearer|SECRET = "|auth key',
    ),
    (
        "secret",
        "&{120}|&{344}|*{256}|&{900}",
        'token = "|api_key = "|password: |Bearer|secret=',
    ),
    (
        "secret",
        "eyJ*{33}.eyJ*{120}.*{20}_*{22}|eyJ*{17}.eyJ*{200}-*{99}_*{99}.*{40}-*{45}",
        "||Bearer|token",
    ),
    (
        "secret",
        "-----BEGIN PRIVATE KEY-----\n&{64}\n&{64}\n&{55}=\n-----END PRIVATE KEY-----",
        "||file",
    ),
    (None, "&{120}|&{344}|*{256}|&{900}", "|data:image/png;base64,|file|checksum"),
    ("secret", "sk_live_#*{23}|pat_#*{35}|key-#*{31}", "|token|use"),
    (
        None,
        "%{32}|%{40}|%{64}|%{8}-%{4}-%{4}-%{4}-%{12}|~-~-~-20##-~|~/~/~_##/~",
        '|commit|sha256:|checksum = "|id=',
    ),
)
_ENDINGS = (" ", " ", ". ", ", ", '" ', "\n")
_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "*": _ALPHANUMERIC,
    "&": _ALPHANUMERIC + "+/",
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic texts, each with its labelled PII spans."""
    rng = Random(seed)
    for _ in range(count):
        kind, templates, phrases = rng.choice(_EXAMPLE_TEMPLATES)
        value = _fill_template(rng.choice(templates.split("|")), rng)
        phrase = rng.choice(phrases.split("|"))
        # Leave some checksums uncorrected: a number introduced as a card or account is PII even if mistyped.
        if not phrase or rng.random() < 0.8:
            value = _with_check_digits(kind, value)
        prefix = f"{_random_filler(rng)} {phrase}".rstrip() + (
            "" if phrase.endswith(("=", '"')) else " "
        )
        text = f"{prefix}{value}{rng.choice(_ENDINGS)}{_random_filler(rng)}"
        yield text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghlmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _random_filler(rng: Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(0, 6)))


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return _random_word(rng) if match[0] == "~" else str(rng.randrange(256))

    value = re.sub(
        r"[#%*&~^]",
        fill_placeholder,
        re.sub(r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template),
    )
    if not value.endswith("?"):
        return value
    return value[:-1] + rng.choice(
        [
            digit
            for digit in string.digits
            if not passes_luhn(extract_digits(value) + digit)
        ]
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return next(
            corrected
            for digit in string.digits
            if passes_luhn(extract_digits(corrected := value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )
