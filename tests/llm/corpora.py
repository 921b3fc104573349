"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import create_small_dataframe

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_work0 _WORK1 key_id key_hash start starts words tokens node count row a.b".split()
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as the operators do."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` synthetic lowercase words."""
    word_ids = (f"{rng.randrange(vocabulary):04d}" for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans("0123456789", "badekiloru"))
        for word_id in word_ids
    )


def edge_case_rows() -> Rows:
    """Return rows with null, empty, blank, non-ASCII and very long texts.

    Also includes null, extreme and duplicate ids, and a fully duplicated row.
    """
    rng = Random(99)
    duplicate_text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Grüße aus\u00a0Köln 😀 世界\x00 \x1c\x85 done\n"),
        (9005, random_text(rng, 30_000)),
        (9006, "x" * 50_000),
        (None, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, None),
        (-(2**63), random_text(rng, 3)),
        (2**63 - 1, random_text(rng, 40)),
        (9007, random_text(rng, 45)),
        (9007, random_text(rng, 45)),
        (9008, duplicate_text),
        (9008, duplicate_text),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with ``num_partitions`` partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns for ``CONFLICTING_COLUMNS`` and for the output columns an operator should overwrite."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that the conflicting columns still hold their sentinel value."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
