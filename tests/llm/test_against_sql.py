"""Check that each report with a reference SQL file matches DuckDB's output for that SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows, get_sql_path
from waybill.llm.queries import (
    near_duplicate_components,
    nearest_embeddings,
    substring_dedup,
    warc_round_trip,
)


@pytest.mark.parametrize(
    "report",
    [substring_dedup, warc_round_trip, nearest_embeddings, near_duplicate_components],
)
def test_report_matches_reference_sql(spark, data_dir, report):
    sf_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(str(sf_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(get_sql_path(report).read_text()).to_arrow_table()
    actual = report(spark, str(sf_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
