"""Top-down forecasting of daily outbound volume per facility.

Daily volume at a single facility is too noisy to estimate seasonality. Network-wide volume is therefore modelled first,
from weekday, season and trend, and then allocated to facilities by their historical share in that season.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.learning.models import publish_evaluation
from waybill.operators.dense import cross_join_calendar
from waybill.rollup.throughput import read_throughput
from waybill.session import materialize
from waybill.sources.tables import DATES, FACILITIES, Table
from waybill.sources.warehouse import Warehouse

VOLUME_FORECAST = Table("facility_volume_forecast")

# A date is treated as a holiday if it has never had a parcel, although at least this many were predicted across all years.
_MISSED_PARCELS_OF_HOLIDAY = 10
# Added to the label to keep the log rate finite for a weekday with no parcels.
_MIN_VOLUME = 0.001


def _historical_value(column: str) -> Column:
    return F.when(F.col("is_past"), F.col(column))


def _forecast_network_volume(volumes: DataFrame, start: Column) -> DataFrame:
    """Predict the ``expected`` network-wide volume per ``full_date``, using Poisson regression on historical days."""
    weekday_flags = [F.dayofweek("full_date") == weekday for weekday in range(2, 8)]
    inputs = [
        *weekday_flags,
        F.col("is_peak_season"),
        F.datediff("full_date", start) / 365,
    ]
    features = array_to_vector(F.array(*(value.cast("double") for value in inputs)))
    days = materialize(
        volumes.groupBy("full_date", "is_peak_season", "is_past").agg(
            F.sum("actual").alias("actual")
        )
    )
    days = days.withColumns(
        {"features": features, "label": F.col("actual") + _MIN_VOLUME}
    )
    if days.filter(_historical_value("actual") > 0).isEmpty():
        return days.select("full_date", F.lit(0.0).alias("expected"))

    model = GeneralizedLinearRegression(family="poisson", regParam=1e-6, tol=1e-3).fit(
        days.filter("is_past")
    )
    month_day_window = Window.partitionBy(
        F.month("full_date"), F.dayofmonth("full_date")
    )
    never_shipped = F.sum(_historical_value("actual")).over(month_day_window) == 0
    is_holiday = never_shipped & (
        F.sum(_historical_value("prediction")).over(month_day_window)
        >= _MISSED_PARCELS_OF_HOLIDAY
    )
    expected = F.when(is_holiday, 0.0).otherwise(F.col("prediction"))
    return model.transform(days).select("full_date", expected.alias("expected"))


def _facility_shares(volumes: DataFrame) -> DataFrame:
    """Compute each facility's ``share`` of historical volume per season, or its overall share if the season had none."""
    sent = volumes.groupBy("facility_code", "is_peak_season").agg(
        coalesce_zero(F.sum(_historical_value("actual"))).alias("sent")
    )
    season_window = Window.partitionBy("is_peak_season")
    season_share = F.try_divide("sent", F.sum("sent").over(season_window))
    overall_share = F.try_divide("ever_sent", F.sum("ever_sent").over(season_window))
    return sent.withColumn(
        "ever_sent", F.sum("sent").over(Window.partitionBy("facility_code"))
    ).select(
        "facility_code",
        "is_peak_season",
        F.coalesce(season_share, overall_share, F.lit(0.0)).alias("share"),
    )


def forecast_facility_volume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start: str = "2025-10-01",
    end: str = "2026-01-01",
) -> DataFrame:
    """Forecast daily outbound parcels per facility from ``start`` to ``end`` (exclusive), training on earlier days.

    The total absolute error is stored alongside that of a baseline that predicts each facility's historical mean.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    start_date = F.lit(start).cast("date")
    calendar = warehouse.read(DATES).filter(
        F.col("full_date") < F.lit(end).cast("date")
    )
    outbound = read_throughput(warehouse).select(
        "facility_code", "full_date", "shipments_out"
    )
    volumes = materialize(
        cross_join_calendar(
            warehouse.read(FACILITIES),
            calendar,
            F.struct("full_date", "is_peak_season"),
            "day",
        )
        .select("facility_code", "day.*")
        .join(outbound, ["facility_code", "full_date"], "left")
        .withColumns(
            {
                "actual": coalesce_zero("shipments_out"),
                "is_past": F.col("full_date") < start_date,
            }
        )
    )
    forecast = (
        volumes.filter(~F.col("is_past"))
        .join(_forecast_network_volume(volumes, start_date), "full_date")
        .join(_facility_shares(volumes), ["facility_code", "is_peak_season"])
        .select(
            "facility_code",
            "full_date",
            "actual",
            (F.col("expected") * F.col("share")).alias("forecast"),
        )
    )
    stored_forecast = warehouse.stored(VOLUME_FORECAST).replace(forecast).read()

    baselines = volumes.groupBy("facility_code").agg(
        coalesce_zero(F.avg(_historical_value("actual"))).alias("baseline")
    )
    metrics = stored_forecast.join(baselines, "facility_code").agg(
        F.count("*").alias("facility_days"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    publish_evaluation(warehouse, "facility_volume", metrics)
    return stored_forecast
