"""Tests that streaming results match the batch SQL regardless of micro-batch boundaries and interruptions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, get_sql_path, values
from tests.faults import count_table_versions, stopped_before_publishing
from tests.messy import MessyData
from tests.rows import (
    DAY,
    utc_datetime,
    make_message,
    payload,
    record,
    make_scan,
    make_shipment,
    write_rows,
)
from waybill.reports.ad_hoc import run_sql
from waybill.sources.tables import (
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse
from waybill.streaming import tracking
from waybill.streaming.runner import MicroBatch, read_parquet_stream, run_stream
from waybill.streaming.scanner_feed import (
    INGESTED_SCANS,
    stream_hourly_scan_load,
    stream_ingest_scans,
)
from waybill.streaming.shipments import (
    CURRENT_SHIPMENTS,
    stream_facility_throughput,
    stream_upsert_shipments,
)
from waybill.streaming.tracking import (
    PENDING_SCANS,
    stream_parcel_position,
    stream_parcel_silences,
    stream_sla_alerts,
)

# Fault injection points: each stream is interrupted just before it commits to the listed tables.
STOPS = {
    stream_ingest_scans: ["ingested_scans_quarantine"],
    stream_hourly_scan_load: ["hourly_scan_load"],
    stream_upsert_shipments: ["current_shipments_quarantine"],
    stream_facility_throughput: ["daily_facility_throughput"],
    stream_parcel_position: ["parcel_positions"],
    stream_parcel_silences: ["parcel_silences"],
    stream_sla_alerts: ["sla_alerts", "waiting_scans"],
}
STREAMED_TABLES = (SHIPMENTS, SCANS, LANDED_SHIPMENTS, LANDED_SCANS)


def append_source_file(source: str, table: Table, rows: list[dict]) -> None:
    table_dir = Path(source, f"{table.name}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def test_batch_written_but_not_checkpointed_is_not_duplicated_on_restart(
    spark, tables, target
):
    source = tables(fact_scan_event=[make_scan(1, 1, 1)])
    sink_table = Table("copies")

    def write_batch(batch: MicroBatch) -> None:
        batch.merge(sink_table, adding=batch.rows)

    def write_batch_and_fail(batch: MicroBatch) -> None:
        write_batch(batch)
        raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_stream(
            read_parquet_stream(spark, source, SCANS, 1),
            Warehouse(spark, target),
            sink_table,
            write_batch_and_fail,
        )
    assert (
        run_stream(
            read_parquet_stream(spark, source, SCANS, 1),
            Warehouse(spark, target),
            sink_table,
            write_batch,
        ).count()
        == 1
    )


def test_pending_changes_are_compacted_only_after_reaching_threshold(
    spark, tables, target, monkeypatch
):
    scans = MessyData(seed=8).tables()[SCANS.name]
    source = tables(fact_scan_event=scans[::6])
    live_table = tracking.LIVE_POSITIONS
    stream_parcel_position(spark, source, target)

    def ingest_and_count_rewrites(
        part: int, compaction_ratio: float, fail_at: Table
    ) -> int:
        monkeypatch.setattr(
            tracking,
            "LIVE_POSITIONS",
            replace(live_table, settle_share=compaction_ratio),
        )
        append_source_file(source, SCANS, scans[part::6])
        with stopped_before_publishing(fail_at.name):
            stream_parcel_position(spark, source, target)
        assert_matches_sql(
            stream_parcel_position(spark, source, target),
            source,
            get_sql_path(stream_parcel_position),
        )
        return count_table_versions(target)[live_table.settled.name] - 1

    assert (
        ingest_and_count_rewrites(1, compaction_ratio=100, fail_at=live_table.pending)
        == 0
    )
    assert (
        ingest_and_count_rewrites(2, compaction_ratio=100, fail_at=live_table.pending)
        == 0
    )
    assert (
        ingest_and_count_rewrites(3, compaction_ratio=0, fail_at=live_table.settled)
        == 1
    )
    assert (
        ingest_and_count_rewrites(4, compaction_ratio=0, fail_at=live_table.settled)
        == 2
    )
    assert (
        ingest_and_count_rewrites(5, compaction_ratio=100, fail_at=live_table.pending)
        == 2
    )
    assert values(
        run_sql(spark, target, query="SELECT sum(scans) FROM parcel_positions")
    ) == [(len(scans),)]


@pytest.fixture
def combined_rows(monkeypatch) -> list[int]:
    """Record the input row count of each Spark partition whenever parcel positions are combined."""
    live_table = tracking.LIVE_POSITIONS
    partition_sizes = []

    def count_and_combine(df: DataFrame) -> DataFrame:
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return live_table.combine(df)

    monkeypatch.setattr(
        tracking, "LIVE_POSITIONS", replace(live_table, combine=count_and_combine)
    )
    return partition_sizes


def test_task_size_does_not_grow_with_backlog(spark, tables, configure, combined_rows):
    configure({"spark.sql.files.minPartitionNum": 1})

    def measure_max_task_rows(num_files: int) -> int:
        source = tables()
        for shipment_id in range(num_files):
            append_source_file(
                source,
                SCANS,
                [
                    make_scan(10 * shipment_id + seq, shipment_id, seq)
                    for seq in (1, 2, 3)
                ],
            )
        combined_rows.clear()
        assert_matches_sql(
            stream_parcel_position(spark, source),
            source,
            get_sql_path(stream_parcel_position),
        )
        return max(combined_rows)

    assert measure_max_task_rows(num_files=30) == measure_max_task_rows(num_files=10)


@pytest.mark.parametrize(
    ("own", "in_batch"),
    [
        (None, 32 << 20),
        ("1g", 32 << 20),
        ("16m", 16 << 20),
        ("512KB", 512 << 10),
        ("70000", 70000),
    ],
)
def test_stream_caps_and_restores_max_partition_bytes(
    spark, tables, target, configure, own, in_batch
):
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    configure({config_key: own} if own else {})

    def record_config(batch: MicroBatch) -> None:
        observed_values.extend(
            session.conf.get(config_key)
            for session in (batch.rows.sparkSession, batch.warehouse.spark)
        )

    scans = read_parquet_stream(
        spark, tables(fact_scan_event=[make_scan(1, 1, 1)]), SCANS, 1
    )
    run_stream(scans, Warehouse(spark, target), PENDING_SCANS, record_config)
    assert observed_values == [str(in_batch)] * 2
    assert spark.conf.get(config_key, None) == own


def test_read_combines_only_parcels_with_pending_changes(
    spark, tables, target, monkeypatch, combined_rows
):
    live_table = replace(tracking.LIVE_POSITIONS, settle_share=100)
    monkeypatch.setattr(tracking, "LIVE_POSITIONS", live_table)
    source = tables(
        fact_scan_event=[make_scan(i, i, 2) for i in range(1, 51)]
        + [make_scan(51, None, 1)]
    )
    stream_parcel_position(spark, source, target)
    append_source_file(
        source,
        SCANS,
        [
            make_scan(52, 7, 3),
            make_scan(53, 8, 1),
            make_scan(54, 99, 1),
            make_scan(55, None, 2),
        ],
    )
    stream_parcel_position(spark, source, target)

    combined_rows.clear()
    positions = live_table.read(Warehouse(spark, target)).drop("scan_id")
    assert_matches_sql(positions, source, get_sql_path(stream_parcel_position))
    assert sum(combined_rows) == 4 + 3


def test_late_scans_shorten_and_retract_scan_gaps(spark, tables, target):
    source = tables(
        fact_scan_event=[
            make_scan(1, 1, 1, DAY),
            make_scan(2, 1, 4, utc_datetime(DAY, hours=100)),
        ]
    )

    def ingest_and_get_gaps(*late_scans: dict) -> list[tuple]:
        append_source_file(source, SCANS, list(late_scans))
        return values(
            stream_parcel_silences(spark, source, target), "silent_since", "resumed_at"
        )

    assert ingest_and_get_gaps() == [
        (utc_datetime(DAY), utc_datetime(DAY, hours=100)),
        (utc_datetime(DAY, hours=100), None),
    ]
    assert ingest_and_get_gaps(make_scan(3, 1, 2, utc_datetime(DAY, hours=48)))[0] == (
        utc_datetime(DAY, hours=48),
        utc_datetime(DAY, hours=100),
    )
    assert (
        ingest_and_get_gaps(
            make_scan(4, 1, 3, utc_datetime(DAY, hours=50), "delivered")
        )
        == []
    )


def test_unmatched_scans_are_buffered_until_shipment_arrives(spark, tables, target):
    source = tables(
        fact_scan_event=[
            make_scan(1, 1, 1, utc_datetime(DAY, hours=24)),
            make_scan(2, 1, 2, utc_datetime(DAY, hours=25)),
        ]
    )
    assert stream_sla_alerts(spark, source, target).isEmpty()
    assert Warehouse(spark, target).read(PENDING_SCANS).count() == 2
    append_source_file(source, SHIPMENTS, [make_shipment(1)])
    assert values(stream_sla_alerts(spark, source, target), "scan_id") == [(2,)]
    assert Warehouse(spark, target).read(PENDING_SCANS).isEmpty()


def test_streams_quarantine_invalid_records(spark, tables, target):
    # The JSON payload is intentionally truncated.
    source = tables(
        landed_scans=[make_message(1, '{"tracking')] * 2,
        landed_shipments=[record(2, None)] * 2,
    )
    assert stream_ingest_scans(spark, source, target).isEmpty()
    assert stream_upsert_shipments(spark, source, target).isEmpty()
    warehouse = Warehouse(spark, target)
    assert values(warehouse.read(INGESTED_SCANS.quarantine), "payload") == [
        ('{"tracking',)
    ]
    assert values(warehouse.read(CURRENT_SHIPMENTS.quarantine), "reasons") == [
        ("missing_value",)
    ]


def test_late_arriving_file_is_deduplicated_without_state_store(spark, tables, target):
    source = tables(
        landed_scans=[
            make_message(1, payload()),
            make_message(3, payload(), received="2025-09-01"),
        ]
    )
    stream_hourly_scan_load(spark, source, target)
    append_source_file(
        source,
        LANDED_SCANS,
        [
            make_message(1, payload()),
            make_message(2, payload()),
            make_message(2, payload()),
        ],
    )
    assert values(stream_hourly_scan_load(spark, source, target)) == [
        ("F1", utc_datetime(DAY, hours=12), 2, 0, 1)
    ]
    assert not list(Path(target).glob("*/_checkpoint/state"))


def test_stream_rejects_stored_table_as_source(spark, tables, target):
    Warehouse.arranged(
        spark, tables(fact_scan_event=[make_scan(1, 1, 1)]), target, SCANS
    )
    with pytest.raises(FileNotFoundError, match="not a stored table"):
        stream_parcel_position(spark, target)
