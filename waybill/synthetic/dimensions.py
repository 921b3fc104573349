"""Synthetic dimension tables. Surrogate keys are consecutive, starting at 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.draws import RowRandom
from waybill.functions.text import padded_code
from waybill.planning.calendar import calendar_days
from waybill.quality.rules import FACILITY_TYPES
from waybill.session import create_small_dataframe
from waybill.sources.tables import CARRIERS, SERVICES, Table

# Transport mode of each carrier, in key order. The last carrier is inactive.
CARRIER_MODES = (
    "road",
    "road",
    "road",
    "road",
    "road",
    "air",
    "air",
    "rail",
    "sea",
    "road",
)
# Code, name, SLA hours and express flag of each service level, in key order.
PRODUCTS = (
    ("STD", "Standard", 72, False),
    ("ECO", "Economy", 120, False),
    ("EXP", "Express", 24, True),
    ("NXT", "Next Day", 18, True),
    ("SDY", "Same Day", 8, True),
    ("INT", "International", 168, False),
)
# Locations assigned to facilities in round-robin order.
CITIES = (
    "Berlin",
    "Hamburg",
    "Munich",
    "Cologne",
    "Frankfurt",
    "Stuttgart",
    "Duesseldorf",
    "Leipzig",
    "Dortmund",
    "Bremen",
    "Hanover",
    "Nuremberg",
)
REGIONS = ("East", "North", "South", "West", "Central")
COUNTRY = "DE"
# Each customer is assigned to the first segment whose divisor evenly divides its key.
SEGMENT_DIVISORS = {"enterprise": 100, "mid_market": 20, "marketplace": 3, "sme": 1}


def _create_keyed_table(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    return create_small_dataframe(
        spark, [(key, *row) for key, row in enumerate(rows, start=1)], table.schema
    )


def _cycle_values_by_id(values: Sequence[str]) -> Column:
    return F.lit(list(values))[(F.col("id") % len(values)).cast("int")]


def generate_calendar(spark: SparkSession, start_date: str, end_date: str) -> DataFrame:
    """Generate the date dimension from ``start_date`` to ``end_date``, inclusive."""
    single_row = spark.range(1, numPartitions=1)
    return calendar_days(
        single_row, F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    )


def generate_carriers(spark: SparkSession) -> DataFrame:
    """Generate the carrier dimension with ten rows."""
    keyed_modes = enumerate(CARRIER_MODES, start=1)
    rows = [
        (f"CAR{key:02d}", f"Carrier {key}", mode, key < len(CARRIER_MODES))
        for key, mode in keyed_modes
    ]
    return _create_keyed_table(spark, CARRIERS, rows)


def generate_service_levels(spark: SparkSession) -> DataFrame:
    """Generate the service level dimension with six rows."""
    return _create_keyed_table(spark, SERVICES, PRODUCTS)


def generate_facilities(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` facilities. As in real data, names are not unique."""
    return spark.range(1, count + 1, numPartitions=1).select(
        F.col("id").alias("facility_key"),
        padded_code("FAC", F.col("id"), 4).alias("facility_code"),
        F.concat_ws(
            " ", _cycle_values_by_id(CITIES), _cycle_values_by_id(FACILITY_TYPES)
        ).alias("facility_name"),
        _cycle_values_by_id(FACILITY_TYPES).alias("facility_type"),
        _cycle_values_by_id(CITIES).alias("city"),
        _cycle_values_by_id(REGIONS).alias("region"),
        F.lit(COUNTRY).alias("country_code"),
        RowRandom(seed, "id")
        .rounded("capacity", 20_000, 100_000)
        .cast("int")
        .alias("capacity_per_day"),
    )


def generate_customers(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` customers with onboarding dates up to 1,000 days after 2022-01-01."""
    key = F.col("id")
    onboarding_offset_days = (
        RowRandom(seed, "id").rounded("onboarding", 0, 1000).cast("int")
    )
    return spark.range(1, count + 1).select(
        key.alias("customer_key"),
        padded_code("CUST", key, 6).alias("customer_code"),
        F.format_string("Merchant %d", key).alias("customer_name"),
        F.coalesce(
            *(
                F.when(key % divisor == 0, segment)
                for segment, divisor in SEGMENT_DIVISORS.items()
            )
        ).alias("segment"),
        F.lit(COUNTRY).alias("country_code"),
        F.date_add(F.lit("2022-01-01").cast("date"), onboarding_offset_days).alias(
            "onboarded_date"
        ),
    )
