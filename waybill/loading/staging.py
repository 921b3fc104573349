"""Stage the nightly CSV files of shipment records for the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import materialize, run_concurrently
from waybill.sources.csv_drops import read_csv_stream
from waybill.sources.tables import LANDED_SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import FILES_PER_BATCH, MicroBatch, run_stream

STAGED_FILES = Table(
    "staged_files", ("source_file string", "lines bigint", "unfit_lines bigint")
)
MALFORMED_LINES = Table("unfit_lines", ("source_file string", "line string"))


def _stage_batch(batch: MicroBatch) -> None:
    lines = materialize(batch.rows)
    is_malformed = (
        F.col("unfit_line").isNotNull()
        | F.col("record_id").isNull()
        | F.col("landed_at").isNull()
    )
    line_text = F.coalesce("unfit_line", F.to_json(F.struct(*LANDED_SHIPMENTS.columns)))
    file_stats = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(is_malformed).alias("unfit_lines")
    )
    valid_records = (
        lines.filter(~is_malformed).select(*LANDED_SHIPMENTS.columns).distinct()
    )
    run_concurrently(
        batch.warehouse.spark,
        lambda: batch.append_missing(LANDED_SHIPMENTS, valid_records, "record_id"),
        lambda: batch.merge(
            MALFORMED_LINES,
            adding=lines.filter(is_malformed).select(
                "source_file", line_text.alias("line")
            ),
        ),
        lambda: batch.merge(STAGED_FILES, adding=file_stats),
    )


def stage_shipment_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load new CSV files under ``source`` into ``landed_shipments``, deduplicating records.

    No business rules are applied here. Lines that do not match the schema, or lack an id or landing time, go to
    ``unfit_lines``. The stream's checkpoint tracks the processed files; ``staged_files`` lists them for auditing.
    """
    csv_stream = read_csv_stream(spark, source, LANDED_SHIPMENTS, files_per_batch)
    return run_stream(
        csv_stream,
        Warehouse.for_job(spark, source, target),
        LANDED_SHIPMENTS,
        _stage_batch,
    )
