"""Salts, window slices and surrogate keys must be deterministic when Spark recomputes lost shuffle output."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, get_sql_path, values
from tests.faults import losing_shuffle_files
from tests.messy import LARGE_INPUT_CONF, MessyData
from waybill.jobs import JOBS
from waybill.loading.customers import overwrite_customers


@pytest.fixture
def source(tables, configure) -> str:
    """Write messy source tables and configure Spark to use skew handling and multiple tasks per stage."""
    configure(
        {**LARGE_INPUT_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    return tables(**MessyData(seed=2).tables())


@pytest.mark.parametrize("name", ["scan_transitions", "scan_history", "track_parcels"])
def test_results_match_sql_after_shuffle_file_loss(spark, source, name):
    with losing_shuffle_files(spark):
        assert_matches_sql(JOBS[name](spark, source), source, get_sql_path(JOBS[name]))


def test_surrogate_keys_are_deterministic_after_shuffle_file_loss(spark, source):
    expected = values(overwrite_customers(spark, source))
    with losing_shuffle_files(spark):
        assert values(overwrite_customers(spark, source)) == expected
