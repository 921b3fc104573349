"""Feed latency and volume monitoring. Row-level checks cannot detect late feeds or missing or duplicate daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    utc_day,
)
from waybill.operators.dense import cross_join_calendar
from waybill.operators.percentiles import exact_percentiles
from waybill.planning.calendar import day_weight
from waybill.session import materialize
from waybill.sources.scan_messages import parse_messages
from waybill.sources.tables import (
    CARRIERS,
    DATES,
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse

# Z-score threshold. Random variation alone exceeds it on fewer than one day in ten thousand.
_ANOMALY_THRESHOLD_DEVIATIONS = 4


def _compute_arrival_lags(
    df: DataFrame, feed: Table, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    lag = micros_between(event_time_col, arrival_time_col).alias("lag")
    return df.select(
        F.lit(feed.name).alias("feed"),
        utc_day(arrival_time_col).alias("arrival_day"),
        "count",
        lag,
    )


def feed_lag(spark: SparkSession, source: str, *, late_hours: int = 24) -> DataFrame:
    """Measure the lag from event time to arrival for shipment records and scanner messages, per feed and day.

    Tail latency indicates the lookback window a load needs. ``early`` rows arrived before their event time, which
    suggests clock skew; ``untimed`` rows have no parseable timestamp. ``repeats`` counts duplicates, which are excluded
    from all other metrics.
    """
    warehouse = Warehouse(spark, source)
    records_df = (
        warehouse.read(LANDED_SHIPMENTS)
        .groupBy("record_id", "landed_at", "changed_at")
        .count()
    )
    messages_df = parse_messages(
        warehouse.read(LANDED_SCANS).groupBy(*LANDED_SCANS.columns).count()
    )
    shipment_lags_df = _compute_arrival_lags(
        records_df, LANDED_SHIPMENTS, "changed_at", "landed_at"
    )
    lags_df = materialize(
        shipment_lags_df.unionByName(
            _compute_arrival_lags(
                messages_df, LANDED_SCANS, "scanned_at", "received_at"
            )
        )
    )

    group_cols = ["feed", "arrival_day"]
    lag = F.col("lag")
    counts_df = lags_df.groupBy(*group_cols).agg(
        F.count("*").alias("arrivals"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(lag.isNull()).alias("untimed"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag > late_hours * MICROS_PER_HOUR).alias("late"),
    )
    percentiles_df = exact_percentiles(
        lags_df, group_cols, "lag", MICROS_PER_MINUTE, median=0.5, p99=0.99
    )
    lag_hours_cols = (
        (F.col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
        for name in ("median", "p99", "maximum")
    )
    return counts_df.join(percentiles_df, group_cols, "left").select(
        *counts_df.columns, *lag_hours_cols
    )


def volume_anomalies(
    spark: SparkSession, source: str, *, history_days: int = 28, factor: float = 1.5
) -> DataFrame:
    """Detect drops and surges in each carrier's daily volume, such as when a file is lost or loaded twice.

    The baseline is the preceding ``history_days``, adjusted for weekends and peak season. A day is flagged only if it
    deviates by more than ``factor`` and is statistically significant, which limits false positives for both small and
    large carriers.
    """
    warehouse = Warehouse(spark, source)
    daily_volume_df = (
        warehouse.read(SHIPMENTS)
        .groupBy("carrier_key", "date_key")
        .agg(F.count("*").alias("shipments"))
    )
    day_struct = F.struct("date_key", "full_date", day_weight().alias("weight"))
    history_window = (
        Window.partitionBy("carrier_key")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-history_days, -1)
    )
    baseline_volume = (
        F.sum("shipments").over(history_window)
        * F.col("weight")
        / F.sum("weight").over(history_window)
    )
    actual = F.col("shipments")
    expected = F.col("expected_shipments")
    anomaly = F.when(actual * factor < expected, "drop").when(
        actual > expected * factor, "surge"
    )
    # Variance-stabilizing transform: the square root of a Poisson count has a standard deviation of about 0.5.
    z_score = 2 * (F.sqrt(actual) - F.sqrt(expected))
    return (
        cross_join_calendar(
            warehouse.read(CARRIERS), warehouse.read(DATES), day_struct, "day"
        )
        .select("carrier_key", "carrier_code", "day.*")
        .join(daily_volume_df, ["carrier_key", "date_key"], "left")
        .fillna({"shipments": 0})
        .withColumn(
            "expected_shipments",
            F.when(F.count("*").over(history_window) == history_days, baseline_volume),
        )
        .filter(anomaly.isNotNull() & (F.abs(z_score) > _ANOMALY_THRESHOLD_DEVIATIONS))
        .select(
            "carrier_code",
            "full_date",
            anomaly.alias("anomaly"),
            actual,
            expected,
            z_score.alias("deviations"),
        )
    )
