"""Ingestion of nightly CSV drops from source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.tables import Table

# CSV drop format. An empty field is null, and a pair of quotes is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {
    "multiLine": "true",
    "recursiveFileLookup": "true",
    # Fail if the header does not match the schema, instead of loading values into the wrong columns.
    "enforceSchema": "false",
    "columnNameOfCorruptRecord": "unfit_line",
    # Spark reads even quoted strings matching nullValue as null, so use a Unicode noncharacter as the sentinel.
    "nullValue": chr(0xFDD0),
    # The default is NUL, which would cause NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream records from all CSV files under ``folder`` using the schema of ``table``.

    ``source_file`` holds each record's file path. ``unfit_line`` holds the raw text of records that fail to parse.
    """
    reader = spark.readStream.schema(f"{table.schema}, unfit_line string").options(
        **CSV_OPTIONS, **_READ_OPTIONS
    )
    records = reader.option("maxFilesPerTrigger", files_per_batch).csv(folder)
    return records.withColumn("source_file", F.col("_metadata.file_path"))
