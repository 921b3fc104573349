"""Tests for stored tables: snapshot isolation, partition rewrites and partition pruning."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.faults import stopped_before_publishing
from tests.rows import utc_datetime, make_scan, make_shipment, write_rows
from waybill.functions.times import Period
from waybill.loading.bulk import load_scans_monthly
from waybill.lookups.facts import read_scan_range, scan_history
from waybill.operators.sizing import SMALL_INPUT_SETTING
from waybill.plans.housekeeping import compact_facts, partition_health, retired_folders
from waybill.reports.ad_hoc import run_sql
from waybill.reports.carriers import sla_breach_counts
from waybill.session import (
    TIMESTAMP_ENCODING,
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_scope,
    apply_recommended_settings,
)
from waybill.sources.tables import DIMENSIONS, SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

MONTHLY_SCANS = [
    make_scan(month, month, 1, f"2025-{month:02d}-15") for month in range(1, 13)
]


@pytest.fixture
def warehouse(spark, tables, target) -> Warehouse:
    """Return a warehouse with one shipment and one scan in each month of 2025."""
    shipments = [make_shipment(month, f"2025-{month:02d}-15") for month in range(1, 13)]
    warehouse = Warehouse.for_job(
        spark, tables(fact_shipment=shipments, fact_scan_event=MONTHLY_SCANS), target
    )
    warehouse.adopt(SHIPMENTS, SCANS)
    return warehouse


def get_scanned_partitions(df) -> list[str]:
    dir_names = {Path(file).parent.name for file in df.inputFiles()}
    return sorted(
        name.removeprefix("month_key=")
        for name in dir_names
        if name.startswith("month_key=")
    )


def test_reader_keeps_snapshot_when_table_is_overwritten(warehouse):
    snapshot = warehouse.read(SCANS)
    warehouse.stored(SCANS).replace(snapshot.filter("scan_id = 3"))
    assert snapshot.count() == warehouse.stored(SCANS).as_of(1).read().count() == 12
    assert values(warehouse.read(SCANS), "scan_id") == [(3,)]


def test_interrupted_write_is_not_visible_to_readers(warehouse):
    with stopped_before_publishing(SCANS.name):
        warehouse.stored(SCANS).publish(warehouse.read(SCANS))
    assert warehouse.read(SCANS).count() == 12


def test_second_concurrent_writer_fails_to_commit(warehouse):
    first_writer = warehouse.stored(SCANS)
    second_writer = warehouse.stored(SCANS)
    first_writer.publish(dropping=[202501])
    with pytest.raises(FileExistsError):
        second_writer.publish(dropping=[202502])
    assert warehouse.stored(SCANS).months[0] == 202502


def test_resolves_latest_version_after_each_commit(warehouse):
    for version in range(2, 19):
        warehouse.stored(SCANS).publish(step=version)
        assert warehouse.stored(SCANS).version.number == version


def test_merge_rewrites_only_partitions_with_deleted_rows(warehouse):
    dirs_before = set(warehouse.stored(SCANS).version.folders)
    updates = (
        warehouse.read(SCANS)
        .filter("scan_id = 2")
        .withColumn("scanned_at", F.lit(utc_datetime("2025-05-20")))
    )
    merged = warehouse.merge(SCANS, removing=updates.select("scan_id"), adding=updates)
    assert [path[-6:] for path in dirs_before - set(merged.version.folders)] == [
        "202502"
    ]
    assert [path[-6:] for path in set(merged.version.folders) - dirs_before] == [
        "202505"
    ]
    assert 202502 not in merged.months and merged.read().count() == 12


@pytest.mark.parametrize("load", [read_scan_range, load_scans_monthly])
def test_load_clusters_files_by_shipment_id_within_partition(
    spark, tables, target, configure, load
):
    source = tables(fact_shipment=[make_shipment(i) for i in range(500)])
    for part in range(6):
        scans = [
            make_scan(i, i * 7 % 500, 1, f"2025-0{3 + part // 3}-15")
            for i in range(part, 1200, 6)
        ]
        write_rows(
            Path(source, f"{SCANS.name}.parquet", f"part-{part}.parquet"), SCANS, scans
        )
    configure({SMALL_INPUT_SETTING: 0, "spark.sql.adaptive.enabled": False})
    load(spark, source, target)

    stored = Warehouse(spark, target).stored(SCANS)
    assert values(stored.read()) == values(Warehouse(spark, source).read(SCANS))
    per_file = (
        stored.read([202503]).withColumn("file", F.input_file_name()).groupBy("file")
    )
    file_stats = values(
        per_file.agg(F.min("shipment_id"), F.max("shipment_id")).drop("file")
    )
    assert len(file_stats) >= 4 and all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(file_stats)
    )


def test_writes_timestamp_statistics_in_untuned_session(spark, tables, target):
    untuned_session = spark.newSession()
    [file] = (
        Warehouse.arranged(
            untuned_session, tables(fact_scan_event=[make_scan(1, 1, 1)]), target, SCANS
        )
        .read(SCANS)
        .inputFiles()
    )
    assert (
        pq.read_metadata(file)
        .row_group(0)
        .column(SCANS.columns.index("scanned_at"))
        .statistics.has_min_max
    )
    assert untuned_session.conf.get(TIMESTAMP_ENCODING, None) is None


def test_lookup_copy_syncs_with_source_until_modified_by_load(spark, tables, target):
    source = tables(fact_scan_event=[make_scan(1, 7, 1)])

    def append_and_count_history(*scans: dict) -> int:
        for row in scans:
            write_rows(
                Path(source, f"{SCANS.name}.parquet", f"part-{row['scan_id']}.parquet"),
                SCANS,
                [row],
            )
        return scan_history(spark, source, target, shipment_id=7).count()

    assert [
        append_and_count_history(),
        append_and_count_history(make_scan(2, 7, 2)),
        append_and_count_history(),
    ] == [1, 2, 2]
    target_warehouse = Warehouse(spark, target)
    assert target_warehouse.stored(SCANS).version.number == 2
    target_warehouse.merge(
        SCANS,
        adding=target_warehouse.read(SCANS).withColumn(
            "scan_id", F.col("scan_id") + 100
        ),
    )
    assert append_and_count_history(make_scan(3, 7, 3)) == 4


def test_append_missing_is_idempotent(spark, target):
    warehouse = Warehouse(spark, target)
    table = Table("numbers")
    for start, end in ((0, 5), (3, 8), (3, 8)):
        stored = warehouse.append_missing(table, spark.range(start, end), "id")
    assert values(stored.read()) == [(i,) for i in range(8)]
    assert stored.version.number == 2


@pytest.mark.parametrize(
    ("start", "end", "months", "scan_ids"),
    [
        ("2025-06-01", "2025-07-01", ["202506"], [6]),
        ("2025-06-15", "2025-08-15", ["202506", "202507", "202508"], [6, 7]),
        ("2025-06-15T00:00:00.000001", "2025-06-30", ["202506"], []),
        ("2030-01-01", "2031-01-01", [], []),
    ],
)
def test_time_range_read_prunes_partitions(
    spark, warehouse, target, start, end, months, scan_ids
):
    scans = read_scan_range(spark, target, start=start, end=end)
    assert get_scanned_partitions(scans) == months
    assert values(scans, "scan_id") == [(scan_id,) for scan_id in scan_ids]


def test_quarterly_report_reads_three_partitions(spark, warehouse, target):
    warehouse.adopt(*DIMENSIONS)
    assert get_scanned_partitions(sla_breach_counts(spark, target)) == [
        "202507",
        "202508",
        "202509",
    ]


def test_sql_can_query_plain_parquet_and_stored_tables(spark, warehouse, target):
    join_query = (
        "SELECT count(*) FROM fact_shipment JOIN dim_carrier USING (carrier_key)"
    )
    assert values(run_sql(spark, warehouse.source.folder.path, query=join_query)) == [
        (12,)
    ]
    partition_query = "SELECT scan_id FROM fact_scan_event WHERE month_key = 202506"
    assert values(run_sql(spark, target, query=partition_query)) == [(6,)]


def test_stores_pre_epoch_and_far_future_timestamps(spark, tables, target):
    edge_case_scans = [
        make_scan(1, 1, 1, "1969-12-31T23:59:59.999999"),
        make_scan(2, 1, 2, "9999-12-31"),
        make_scan(3, 1, 3, "0001-01-02"),
    ]
    warehouse = Warehouse.arranged(
        spark, tables(fact_scan_event=edge_case_scans), target, SCANS
    )
    assert warehouse.stored(SCANS).months == [101, 196912, 999912]
    assert values(
        warehouse.read(SCANS, Period("1900-01-01", "1970-01-01")), "scan_id"
    ) == [(1,)]


def test_partition_health_detects_row_in_wrong_partition(spark, warehouse, target):
    stored = warehouse.stored(SCANS)
    write_rows(
        Path(stored.path, stored.version.folders[0], "stray.parquet"),
        SCANS,
        [make_scan(99, 1, 2, "2025-09-01")],
    )
    health = partition_health(spark, target)
    unhealthy_partitions = values(
        health.filter("misfiled_rows > 0"),
        "table_name",
        "month",
        "row_count",
        "misfiled_rows",
        "files",
    )
    assert unhealthy_partitions == [(SCANS.name, date(2025, 1, 1), 2, 1, 2)]
    assert health.count() == 24


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(
    spark, warehouse, target
):
    march_scans = warehouse.read(SCANS).filter("scan_id = 3")
    for scan_id in (100, 200):
        warehouse.merge(SCANS, adding=march_scans.withColumn("scan_id", F.lit(scan_id)))
    rows_before = values(warehouse.read(SCANS))
    assert set(values(compact_facts(spark, target, max_folders=2), "files")) == {(1,)}
    assert values(warehouse.read(SCANS)) == rows_before


def test_compaction_clusters_files_by_shipment_id_and_splits_skewed_key(
    spark, tables, target, configure
):
    scans = [make_scan(i, i * 7 % 500 if i % 3 else 250, 1) for i in range(1200)]
    warehouse = Warehouse.arranged(
        spark, tables(fact_scan_event=scans), target, SHIPMENTS, SCANS
    )
    configure({"spark.sql.adaptive.enabled": False})
    compact_facts(spark, target, max_folders=0)
    per_file = (
        warehouse.read(SCANS).withColumn("file", F.input_file_name()).groupBy("file")
    )
    file_stats = values(
        per_file.agg(F.min("shipment_id"), F.max("shipment_id"), F.count("*")).drop(
            "file"
        )
    )
    assert all(
        prev_max <= next_min
        for (_, prev_max, _), (next_min, _, _) in pairwise(file_stats)
    )
    assert (
        sum(count for *_, count in file_stats) == 1200
        and max(count for *_, count in file_stats) < 300
    )


@pytest.mark.parametrize("table", [SCANS, Table("unfiled")], ids=["monthly", "whole"])
def test_appends_are_compacted_only_once(warehouse, table):
    stored = warehouse.stored(table)
    march_scans = warehouse.read(SCANS).filter("scan_id = 3")
    stored.replace(march_scans, marker="kept")
    dir_counts = []
    for _ in range(3):
        stored.publish(march_scans).compact_appends(max_folders=1)
        dir_counts.append(len(stored.version.folders))
    assert dir_counts == [1, 2, 2]
    assert stored.read().count() == 4 and stored.note("marker") == "kept"


def test_retired_folders_lists_paths_unreferenced_by_retained_versions(
    spark, warehouse, target
):
    stored = warehouse.stored(SCANS)
    january_path = f"{stored.path}/{stored.version.folders[0]}"
    stored.publish(dropping=[202501])
    assert values(retired_folders(spark, target, keep_versions=2)) == []
    assert values(retired_folders(spark, target, keep_versions=1)) == [
        (SCANS.name, january_path)
    ]
    assert Path(january_path).exists()


def test_recommended_settings_preserve_explicit_config(spark):
    session = apply_recommended_settings(spark.newSession())
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
