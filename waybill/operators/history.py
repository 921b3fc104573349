"""Temporal operators: SCD Type 2 history and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.ordered import (
    LastNonNull,
    Next,
    Lag,
    RunningSum,
    with_window_measures,
)
from waybill.operators.sizing import find_hot_keys, materialize_if_large


def build_scd2_history(
    states: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD2 history with ``version`` and ``valid_to``, dropping rows whose attributes are unchanged.

    ``states`` must have one row per ``key`` and ``valid_from``. A null ``valid_from`` marks the initial state.
    """
    states = materialize_if_large(states)
    hot = find_hot_keys(states, key)
    state = F.struct(*attributes)
    lagged = with_window_measures(states, key, ["valid_from"], hot, _before=Lag(state))
    changes = lagged.filter(~F.col("_before").eqNullSafe(state)).drop("_before")
    versions = with_window_measures(
        changes,
        key,
        ["valid_from"],
        hot,
        version=RunningSum(F.lit(1)),
        valid_to=Next("valid_from"),
    )
    return versions.withColumn("version", F.col("version").cast("int"))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_order: Sequence[str],
    event_order: Sequence[str],
    hot: Sequence | None = None,
) -> DataFrame:
    """Join each probe row to the latest event for its key at or before its timestamp, and count the events up to then.

    ``probe_order`` and ``event_order`` each list the timestamp column followed by tiebreakers. The result has the
    probe columns, an ``event`` struct (null if there is no match) and ``events_so_far``. Probes and events are unioned
    into one timeline per key, so cost scales with the sum of their row counts rather than the product.
    """
    (probe_time, *probe_tiebreakers), (event_time, *event_tiebreakers) = (
        probe_order,
        event_order,
    )
    tagged_events = events.filter(
        F.col(key).isNotNull() & F.col(event_time).isNotNull()
    ).select(
        key,
        F.col(event_time).alias("_time"),
        F.lit(False).alias("_is_probe"),
        F.struct(*(name for name in events.columns if name != key)).alias("_event"),
    )
    tagged_probes = probes.withColumns(
        {"_time": F.col(probe_time), "_is_probe": F.lit(True)}
    )
    timeline = with_window_measures(
        tagged_probes.unionByName(tagged_events, allowMissingColumns=True),
        key,
        [
            "_time",
            "_is_probe",
            *(f"_event.{name}" for name in event_tiebreakers),
            *probe_tiebreakers,
        ],
        hot,
        event=LastNonNull("_event"),
        events_so_far=RunningSum((~F.col("_is_probe")).cast("int")),
    )
    return timeline.filter("_is_probe").select(
        *probes.columns, "event", "events_so_far"
    )
