"""Check that each job with a SQL file of the same name returns the same result as running that SQL in DuckDB.

Each job runs on the sample warehouse, on messy data, on messy data with the query plans for large skewed tables, and
on a warehouse with empty fact tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duckdb_query, get_sql_path, values
from tests.messy import LARGE_INPUT_CONF, MessyData
from tests.rows import write_tables
from waybill.jobs import JOBS
from waybill.loading.customers import overwrite_customers
from waybill.loading.shipments import upsert_shipments

CASES = ("sample", "messy", "large", "empty")
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]


@pytest.fixture(scope="module")
def cases(
    spark: SparkSession, data_dir: Path, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    """Map each case to its session and source directory. The large case's session also lacks the recommended settings."""
    large_input_session = spark.newSession()
    for name, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(name, value)
    return {
        "sample": (spark, str(data_dir / "sf0.01")),
        "messy": (
            spark,
            write_tables(
                tmp_path_factory.mktemp("messy"), **MessyData(seed=1).tables()
            ),
        ),
        "large": (
            large_input_session,
            write_tables(
                tmp_path_factory.mktemp("large"), **MessyData(seed=2).tables()
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, cases
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, because Spark overhead dominates the runtime on small tables."""

    def compare(case: str, name: str) -> None:
        session, source = cases[case]
        assert_matches_sql(
            JOBS[name](session, source), source, get_sql_path(JOBS[name])
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (params["case"], params["name"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(comparisons, case, name):
    comparisons[case, name].result()


def _extract_new_keys(
    result_df: DataFrame, key_column: str
) -> tuple[DataFrame, list[int]]:
    is_inserted = F.col("action") == "inserted"
    new_keys = [value for (value,) in values(result_df.filter(is_inserted), key_column)]
    return (
        result_df.withColumn(key_column, F.when(~is_inserted, F.col(key_column))),
        new_keys,
    )


def _expected_new_keys(source: str, max_key_sql: str, count: int) -> list[int]:
    [(max_key,)] = values(duckdb_query(source, max_key_sql))
    return [(max_key or 0) + offset for offset in range(1, count + 1)]


@pytest.mark.parametrize("case", CASES)
def test_upsert_matches_sql_and_assigns_ids_unused_by_either_fact_table(cases, case):
    session, source = cases[case]
    merged_df, new_ids = _extract_new_keys(
        upsert_shipments(session, source), "shipment_id"
    )
    assert_matches_sql(
        merged_df, source, get_sql_path(upsert_shipments, "shipments_after_upsert")
    )
    max_id_sql = "SELECT max(shipment_id) FROM fact_shipment FULL JOIN fact_scan_event USING (shipment_id)"
    assert new_ids == _expected_new_keys(source, max_id_sql, len(new_ids))


@pytest.mark.parametrize("case", CASES)
def test_overwrite_matches_sql_and_assigns_sequential_surrogate_keys(cases, case):
    session, source = cases[case]
    merged_df, new_keys = _extract_new_keys(
        overwrite_customers(session, source), "customer_key"
    )
    assert_matches_sql(
        merged_df,
        source,
        get_sql_path(overwrite_customers, "customers_after_overwrite"),
    )
    assert new_keys == _expected_new_keys(
        source, "SELECT max(customer_key) FROM dim_customer", len(new_keys)
    )
