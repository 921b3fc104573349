"""Synthetic shipment and scan facts. Values are derived by hashing the seed and row id, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.draws import RowRandom, weighted_choice
from waybill.functions.text import padded_code
from waybill.functions.times import MICROS_PER_HOUR, add_micros, utc_midnight
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.planning.calendar import weighted_days
from waybill.planning.quotas import CARRIER_CUTOFFS
from waybill.planning.timetable import FEWEST_SCANS, MOST_SCANS, generate_planned_scans
from waybill.session import materialize
from waybill.sources.tables import FACILITIES, SHIPMENTS
from waybill.sources.warehouse import Warehouse

# Cumulative probabilities for service levels (in key order) and statuses.
SERVICE_CUTOFFS = (0.55, 0.72, 0.86, 0.94, 0.98)
STATUS_CUTOFFS = (0.885, 0.945, 0.985, 0.996)
STATUSES_BY_SHARE = ("delivered", "in_transit", "delayed", "returned", "lost")
# Multiplier applied to the base transit time, by status. Other statuses get a null delivery time.
TRANSIT_TIME_MULTIPLIERS = {"delivered": 1.0, "delayed": 2.5}
# The merchants with the lowest keys send this fraction of all parcels in addition to their uniform share.
LARGE_MERCHANTS, LARGE_MERCHANT_SHARE = 50, 0.08
# (min, max) scan counts for normal and problem journeys, and the fraction of problem journeys.
ORDINARY_SCANS = (FEWEST_SCANS, 7)
TROUBLED_SCANS = (9, MOST_SCANS)
TROUBLED_SHARE = 0.02


def _assign_weighted_dates(
    shipments: DataFrame, calendar: DataFrame, rng: RowRandom
) -> DataFrame:
    """Assign each shipment a ``full_date`` and ``date_key`` by sampling days in proportion to their weights."""
    weight_units = F.explode(F.sequence("pool_first", "pool_last")).alias("unit")
    date_lookup = materialize(
        weighted_days(calendar).select(weight_units, "full_date", "date_key")
    )
    shipments_with_unit = shipments.withColumn(
        "unit", F.floor(rng.uniform("day", 0, date_lookup.count())) + 1
    )
    return join_lookup(shipments_with_unit, date_lookup, "unit", hot=NO_HOT_KEYS)


def generate_shipments(
    shipment_ids: DataFrame,
    calendar: DataFrame,
    facilities: int,
    customers: int,
    seed: int,
) -> DataFrame:
    """Generate one shipment per row of ``shipment_ids``. ``facilities`` and ``customers`` are dimension row counts."""
    rng = RowRandom(seed, "shipment_id")
    base_columns = {
        "shipped_at": add_micros(
            utc_midnight("full_date"), rng.rounded("second", 0, 86_000) * 1_000_000
        ),
        "status": weighted_choice(
            rng.uniform("status"), STATUS_CUTOFFS, STATUSES_BY_SHARE
        ),
        "origin_facility_key": rng.rounded("origin", 1, facilities),
    }
    origin = F.col("origin_facility_key")
    destination = F.coalesce(
        F.nullif(rng.rounded("destination", 1, facilities), origin),
        origin % facilities + 1,
    )
    transit_multiplier = F.coalesce(
        *(
            F.when(F.col("status") == status, factor)
            for status, factor in TRANSIT_TIME_MULTIPLIERS.items()
        )
    )
    transit_micros = (
        rng.rounded("transit", 6, 96) * MICROS_PER_HOUR * transit_multiplier
    ).cast("bigint")
    is_large_merchant = rng.uniform("merchant size") < LARGE_MERCHANT_SHARE
    large_merchant_key = rng.rounded("merchant", 1, min(LARGE_MERCHANTS, customers))
    return (
        _assign_weighted_dates(shipment_ids, calendar, rng)
        .withColumns(base_columns)
        .select(
            "shipment_id",
            padded_code("TRK", F.col("shipment_id"), 12).alias("tracking_number"),
            "shipped_at",
            add_micros("shipped_at", transit_micros).alias("delivered_at"),
            "date_key",
            weighted_choice(rng.uniform("carrier"), CARRIER_CUTOFFS)
            .cast("bigint")
            .alias("carrier_key"),
            origin,
            destination.alias("dest_facility_key"),
            weighted_choice(rng.uniform("service"), SERVICE_CUTOFFS)
            .cast("bigint")
            .alias("service_key"),
            F.when(is_large_merchant, large_merchant_key)
            .otherwise(rng.rounded("merchant", 1, customers))
            .alias("customer_key"),
            rng.rounded("weight", 100, 30_000).cast("int").alias("weight_grams"),
            rng.uniform("value", 5, 500).cast("decimal(12,2)").alias("declared_value"),
            rng.uniform("cost", 3.5, 31.5).cast("decimal(10,2)").alias("shipping_cost"),
            rng.rounded("zones", 1, 6).cast("smallint").alias("zone_count"),
            "status",
        )
    )


def generate_scans(shipments: DataFrame, facilities: DataFrame, seed: int) -> DataFrame:
    """Generate a random number of scans per shipment, within its transit window and routed through ``facilities``."""
    rng = RowRandom(seed, "shipment_id")
    problem_scan_count = F.when(
        rng.uniform("trouble") < TROUBLED_SHARE, rng.rounded("scans", *TROUBLED_SCANS)
    )
    shipment_id = F.col("shipment_id")
    scan_sequence = F.col("scan_sequence")
    waypoint_key = F.get(
        "sites",
        (F.pmod(shipment_id, F.size("sites")) * scan_sequence % F.size("sites")).cast(
            "int"
        ),
    )
    return (
        generate_planned_scans(
            shipments,
            problem_scan_count.otherwise(rng.rounded("scans", *ORDINARY_SCANS)),
        )
        .withColumn(
            "sites",
            facilities.agg(F.sort_array(F.collect_list("facility_key"))).scalar(),
        )
        .select(
            (shipment_id * 2 ** MOST_SCANS.bit_length() + scan_sequence).alias(
                "scan_id"
            ),
            shipment_id,
            F.col("planned_at").alias("scanned_at"),
            F.coalesce("facility_key", waypoint_key).alias("facility_key"),
            "scan_type",
            scan_sequence,
        )
    )


def synthetic_scans(spark: SparkSession, source: str, *, seed: int = 1) -> DataFrame:
    """Generate scans consistent with the stored shipments, for testing journey jobs when no scan data is available."""
    warehouse = Warehouse(spark, source)
    return generate_scans(warehouse.read(SHIPMENTS), warehouse.read(FACILITIES), seed)
