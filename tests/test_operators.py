"""Skew-aware operators must match the native Spark operators and spread hot keys across partitions."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, values
from waybill.operators.bloom import split_by_bloom_filter
from waybill.operators.history import as_of_join, build_scd2_history
from waybill.operators.joins import join_lookup, join_sparse, prefilter_for_join
from waybill.operators.ordered import (
    SLICE_COLUMN,
    LastNonNull,
    Next,
    Lag,
    RunningSum,
    with_window_measures,
    compute_window_parts,
)
from waybill.operators.percentiles import exact_percentiles
from waybill.operators.picking import get_latest_records
from waybill.operators.sizing import (
    HOT_KEY_SETTING,
    SMALL_INPUT_SETTING,
    find_hot_keys,
    is_small,
    estimate_input_bytes,
)
from waybill.session import materialize, create_small_dataframe

HOT_KEY = 7


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows: a third with HOT_KEY and about a tenth with a null key. ``sparse`` is nearly always null."""
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).when(
        F.col("id") % 7 != 0, F.col("id") % 500
    )
    sparse = F.when(F.col("id") % 900 == 300, F.col("id"))
    return materialize(
        spark.range(3000).withColumns(
            {"key": key, "step": F.hash("id") % 4, "sparse": sparse}
        )
    )


def get_split_keys(df) -> list[tuple]:
    split_counts_df = find_hot_keys(df, "key").with_parts(
        df.select("key").distinct(), "key", "parts"
    )
    return values(split_counts_df.filter("parts > 1"), "key")


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_small_input_skips_hot_key_detection(skewed):
    assert is_small(skewed) and not find_hot_keys(skewed, "key")


def test_input_of_unknown_size_is_not_small(spark):
    assert not is_small(spark.createDataFrame([(1,)], "id int"))


def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure({SMALL_INPUT_SETTING: 0, HOT_KEY_SETTING: 20_000})
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).when(
        F.col("id") % 4 != 0, F.col("id") % 100
    )
    assert get_split_keys(spark.range(300_000).withColumn("key", key)) == [
        (None,),
        (HOT_KEY,),
    ]


def test_thousands_of_hot_keys_are_all_split(spark, as_if_large):
    key = F.when(F.col("id") < 90_000, F.col("id") % 3000).otherwise(F.col("id"))
    assert get_split_keys(spark.range(90_020).withColumn("key", key)) == [
        (key,) for key in range(3000)
    ]


def test_sliced_windows_match_native_windows(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("step", "id")
    expected_df = skewed.select(
        "*",
        F.lead("id").over(window).alias("next"),
        F.lag("id").over(window).alias("previous"),
        F.last("sparse", ignorenulls=True).over(window).alias("known"),
        F.sum("step").over(window).alias("total"),
    )
    offset_measures = {"next": Next("id"), "previous": Lag("id")}
    running_measures = {"known": LastNonNull("sparse"), "total": RunningSum("step")}
    assert values(
        with_window_measures(
            skewed, "key", ["step", "id"], **offset_measures, **running_measures
        )
    ) == values(expected_df)


def test_hot_key_slice_size_is_bounded(skewed, as_if_large):
    _, hot_df = compute_window_parts(skewed, "key", ["step", "id"], next=Next("id"))
    slices = hot_df.filter(F.col("key") == HOT_KEY).groupBy(SLICE_COLUMN)
    assert max(size for (size,) in values(slices.count(), "count")) < 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 400, HOT_KEY).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert values(join_lookup(skewed, lookup_df, "key", how)) == values(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    lookup_df = spark.range(500).toDF("key")
    assert max_partition_size(skewed.join(lookup_df, "key")) > 1000
    assert max_partition_size(join_lookup(skewed, lookup_df, "key")) < 700


def test_salted_join_spreads_exact_duplicates_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    duplicates_df = spark.range(3200, numPartitions=32).select(
        F.least("id", F.lit(HOT_KEY)).alias("key")
    )
    assert (
        max_partition_size(
            join_lookup(duplicates_df, spark.range(500).toDF("key"), "key")
        )
        < 1600
    )


@pytest.mark.parametrize(
    "keys", [["key"], ["key", "step"]], ids=["one key", "two keys"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_native_join_with_mismatched_key_types(
    spark, skewed, as_if_large, how, keys
):
    lookup_df = create_small_dataframe(
        spark,
        [(HOT_KEY, 1, "a"), (20, 0, "b"), (None, 1, "c")],
        "key short, step long, note string",
    )
    joined_df = join_sparse(skewed, lookup_df.select(*keys, "note"), keys, how)
    assert values(joined_df) == values(
        skewed.join(lookup_df.select(*keys, "note"), keys, how)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, excluded_df = split_by_bloom_filter(
        spark.range(-500_000, 500_000), spark.range(0, 500_000, 2), ["id"]
    )
    is_member = (F.col("id") >= 0) & (F.col("id") % 2 == 0)
    [(true_positives, false_positives)] = collect_rows(
        candidates_df.agg(F.count_if(is_member), F.count_if(~is_member))
    )
    assert true_positives == 250_000 and false_positives < 100
    assert excluded_df.count() == 750_000 - false_positives


def test_prefilter_keeps_all_matching_rows(spark, skewed, configure):
    join_keys_df = materialize(spark.range(20, 40, 5, numPartitions=1).toDF("key"))
    for threshold in (0, estimate_input_bytes(join_keys_df)):
        configure({SMALL_INPUT_SETTING: threshold})
        assert values(prefilter_for_join(skewed, join_keys_df, "key")) == values(
            skewed.filter(F.col("key").isin(20, 25, 30, 35))
        )


def test_get_latest_records_takes_all_columns_from_latest_row(spark):
    rows = [("old", 1, 1, 9), (None, 1, 2, 2), ("tied", 1, 2, 1)]
    df = spark.createDataFrame(rows, "note string, k int, t int, n int")
    assert values(get_latest_records(df, ["k"], ["t", "n"])) == [(None, 1, 2, 2)]


@pytest.mark.parametrize("bin_width", [1, 50, 10**9])
def test_exact_percentiles_match_numpy(spark, bin_width):
    rng = Random(2)
    groups = {
        "one": [5],
        "pair": [-1000, 1000],
        "ties": [3] * 40 + [900],
        "wide": [rng.randint(-5000, 5000) for _ in range(501)],
    }
    rows = [
        (name, value) for name, samples in groups.items() for value in (*samples, None)
    ] + [("nulls", None)]
    df = spark.createDataFrame(rows, "name string, value long")
    result_df = exact_percentiles(
        df, ["name"], "value", bin_width, least=0.0, median=0.5, p95=0.95, most=1.0
    )
    expected = [
        (
            name,
            len(samples),
            float(np.mean(samples)),
            max(samples),
            *np.percentile(samples, [0, 50, 95, 100]).tolist(),
        )
        for name, samples in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_scd2_history_collapses_only_consecutive_duplicates(spark):
    states = [
        ("a", None, "x"),
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("a", 3, "y"),
        ("a", 4, "x"),
        ("b", 5, None),
    ]
    result_df = build_scd2_history(
        spark.createDataFrame(states, "code string, valid_from int, state string"),
        "code",
        ["state"],
    )
    assert values(result_df, "code", "version", "state", "valid_from", "valid_to") == [
        ("a", 1, "x", None, 2),
        ("a", 2, "y", 2, 4),
        ("a", 3, "x", 4, None),
        ("b", 1, None, 5, None),
    ]


def test_as_of_join_matches_brute_force_search(spark, as_if_large):
    rng = Random(3)
    probes, events = (
        [
            (
                rng.choice([HOT_KEY, HOT_KEY, 1, 2, unmatched_key, None]),
                rng.randint(0, 30),
                row_id,
            )
            for row_id in range(150)
        ]
        for unmatched_key in (3, 4)
    )
    expected = []
    for key, as_of_time, probe_id in probes:
        prior_events = [
            event[1:]
            for event in events
            if key is not None and event[0] == key and event[1] <= as_of_time
        ]
        expected.append(
            (
                probe_id,
                max(prior_events)[1] if prior_events else None,
                len(prior_events),
            )
        )
    result_df = as_of_join(
        spark.createDataFrame(probes, "key int, asked int, probe int"),
        spark.createDataFrame(events, "key int, happened int, number int"),
        "key",
        ["asked", "probe"],
        ["happened", "number"],
    )
    assert (
        values(result_df.select("probe", "event.number", "events_so_far")) == expected
    )
