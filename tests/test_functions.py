"""Test column expressions against values computed by hand or with exact arithmetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from waybill.functions.draws import RowRandom, portable_hash, weighted_choice
from waybill.functions.exact import floor_div, rounded_ratio
from waybill.functions.parcels import normalize_tracking_number
from waybill.functions.text import padded_code, format_size
from waybill.functions.times import (
    Period,
    date_key,
    timestamp_literal,
    micros_between,
    utc_day,
    utc_month,
    format_utc_timestamp,
)


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_rounded_ratio_equals_exact_rounding(spark):
    rng = Random(1)
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (201, 200),
        (0, 5),
        (10**18 - 1, 2 * 10**20),
        (10**24 + 1, 10**20),
    ]
    pairs += [
        (rng.randint(-(10**9), 10**9), rng.choice([2, 8, 200, 3, 7919]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(28,0), d decimal(28,0)"
    )
    with localcontext(prec=80):
        expected = [
            ((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for n, d in pairs
        ]
    assert (
        collect_rows(df.select(rounded_ratio(F.col("n"), F.col("d"), 18, 2)))
        == expected
    )


def test_rounded_ratio_is_null_for_zero_or_null_denominator(spark):
    ratios = (
        rounded_ratio(F.lit(1), F.lit(denominator).cast("int"), 5, 2)
        for denominator in (0, None)
    )
    assert evaluate(spark, *ratios) == (None, None)


def test_floor_div_rounds_negative_values_down(spark):
    quotients = (floor_div(F.lit(value), 10) for value in (-11, -10, -1, 0, 9, 10))
    assert evaluate(spark, *quotients) == (-2, -1, -1, 0, 0, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    year_end = timestamp_literal("2024-12-31T23:59:59.999999")
    assert evaluate(
        spark,
        date_key(utc_day(year_end)),
        utc_month(year_end),
        format_utc_timestamp(year_end),
        utc_day(timestamp_literal("1969-12-31T23:59:59")),
        micros_between(
            timestamp_literal("2025-03-09"), timestamp_literal("2025-03-10T02:00+02:00")
        ),
    ) == (
        20241231,
        date(2024, 12, 1),
        "2024-12-31 23:59:59.999999",
        date(1969, 12, 31),
        86_400_000_000,
    )


@pytest.mark.parametrize(
    ("period", "months"),
    [
        (Period("2025-01-01", "2025-02-01"), [202501]),
        (
            Period("2024-12-31T23:59", "2025-02-01T00:00:00.000001"),
            [202412, 202501, 202502],
        ),
        (Period(start="2025-02-01T00:30+01:00"), [202501, 202502]),
        (Period(end="2025-01-01"), [202411, 202412]),
    ],
)
def test_period_matches_only_overlapping_months(period, months):
    assert [
        month for month in (202411, 202412, 202501, 202502) if period.touches(month)
    ] == months


def test_normalize_tracking_number_changes_only_spaces_and_ascii_letters(spark):
    raw_numbers = ("  pq12 ", "pq12\t", "straße", "\N{LATIN SMALL LETTER DOTLESS I}")
    assert evaluate(
        spark, *(normalize_tracking_number(F.lit(text)) for text in raw_numbers)
    ) == ("PQ12", "PQ12\t", "STRAßE", raw_numbers[3])


def test_portable_hash_matches_md5_prefix(spark):
    assert evaluate(spark, portable_hash("st", F.lit("42"))) == (2230473438,)


def test_weighted_choice_selects_next_value_at_cutoff(spark):
    choices = (
        weighted_choice(F.lit(draw), [0.25, 0.5], "abc")
        for draw in (0.0, 0.25, 0.49, 0.5, 0.99)
    )
    assert evaluate(spark, *choices) == ("a", "b", "b", "c", "c")
    with pytest.raises(ValueError, match="rising"):
        weighted_choice(F.lit(0.1), [0.5, 0.25])


def test_row_random_is_uncorrelated_across_streams_and_seeds(spark):
    first, *others = (
        RowRandom(seed, "id").uniform(stream)
        for seed, stream in ((1, "a"), (1, "b"), (2, "a"))
    )
    stats = (
        spark.range(50_000)
        .agg(F.avg(first) - 0.5, *(F.corr(first, other) for other in others))
        .first()
    )
    assert stats == pytest.approx((0, 0, 0), abs=0.02)


def test_padded_code_does_not_truncate(spark):
    assert evaluate(
        spark, padded_code("F", F.lit(7), 4), padded_code("F", F.lit(123456), 4)
    ) == ("F0007", "F123456")


def test_format_size_keeps_at_least_two_digits(spark):
    sizes = (0, 10_239, 10_240, 1_048_576, 11 * 1024**2, 100 * 1024**4)
    expected = ("0 bytes", "10239 bytes", "10 kB", "1024 kB", "11 MB", "100 TB")
    assert (
        evaluate(spark, *(format_size(F.lit(size).cast("bigint")) for size in sizes))
        == expected
    )
