"""Tokenize text and build templates that replace numbers, names and units with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER, NAME, UNIT, PRONOUN = PLACEHOLDERS = (
    "<number>",
    "<name>",
    "<unit>",
    "<pronoun>",
)

# Matches a run of letters, a number including internal punctuation, or a currency or percent sign.
_WORD_PATTERN = r"[\p{L}\p{M}]+|\p{N}(?:[\p{N}.,:/]*\p{N})?|[$€£¥%]"

# English words that are substituted when a question is rewritten with different parameters.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
_UNIT_NAMES = """
    dollar cent euro pound second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile milligram gram kilogram ton tonne ounce liter litre gallon pint cup degree
"""
_UNIT_SYMBOLS = (
    "$ € £ ¥ % percent yen inch inches foot feet mm cm km ft mph mg kg lb lbs oz ml"
)
_PRONOUNS = "he she him her his hers himself herself"

_QUESTION_WORDS = "who whom whose what which when where why how"


def extract_words(text: Column) -> Column:
    """Split text into words, preserving case and dropping punctuation and whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def fold_case(words: Column) -> Column:
    """Convert words to uppercase, which, unlike lowercase, makes "Straße" match "STRASSE"."""
    return F.transform(words, lambda word: F.upper(word))


def is_question_word(folded_word: Column) -> Column:
    """Check whether an uppercase word is an English question word."""
    return folded_word.isin(_QUESTION_WORDS.upper().split())


def to_template(words: Column, folded_words: Column) -> Column:
    """Return ``folded_words`` with a placeholder for each word that could differ between variants of a question.

    Every capitalised word is treated as a name, even at the start of a sentence. This keeps placeholders independent
    of context, so a passage has the same template wherever it appears.
    """
    units = [
        *_UNIT_SYMBOLS.upper().split(),
        *(
            name + suffix
            for name in _UNIT_NAMES.upper().split()
            for suffix in ("", "S")
        ),
    ]

    def to_token(word: Column, folded_word: Column) -> Column:
        return (
            F.when(
                F.ascii(word).between(ord("0"), ord("9"))
                | folded_word.isin(_NUMBER_WORDS.upper().split()),
                NUMBER,
            )
            .when(folded_word.isin(units), UNIT)
            .when(folded_word.isin(_PRONOUNS.upper().split()), PRONOUN)
            .when((F.ascii(word) == F.ascii(folded_word)) & (word != folded_word), NAME)
            .otherwise(folded_word)
        )

    return F.zip_with(words, folded_words, to_token)
