"""Tests for the command-line interface."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.compare import duckdb_query, get_sql_path, values
from tests.rows import make_shipment
from waybill.cli import main
from waybill.jobs import JOBS


def test_passes_options_to_job_and_prints_result(spark, tables, capsys):
    source = tables(
        fact_shipment=[make_shipment(1, customer_key=3, shipping_cost="12.34")]
    )
    assert main(["customer_totals", source, "--customer-key", "3"], spark) == 0
    assert "12.34" in capsys.readouterr().out


def test_saves_dry_run_result(spark, tables, target):
    source = tables(fact_shipment=[make_shipment(1, status="lost"), make_shipment(2)])
    assert (
        main(
            ["carrier_exceptions", source, "--start", "2025-01-01", "--save", target],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(target), "shipment_id") == [(1,)]


def test_explain_prints_query_plan(spark, tables, capsys):
    assert main(["customer_totals", tables(), "--explain"], spark) == 0
    assert "EqualTo(customer_key,17)" in capsys.readouterr().out


def test_failed_quality_gate_returns_exit_code_one(spark, tables, capsys):
    assert (
        main(
            ["quality_gate", tables(fact_shipment=[make_shipment(1, carrier_key=99)])],
            spark,
        )
        == 1
    )
    assert "1 of the quality checks failed" in capsys.readouterr().err


@pytest.mark.parametrize("name", JOBS)
def test_help_prints_job_docstring(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_docs_list_every_job_with_its_sql_columns(tables):
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_columns = dict(
        re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert list(documented_columns) == list(JOBS)
    source = tables()
    for name, job in JOBS.items():
        if get_sql_path(job).exists():
            assert (
                documented_columns[name].split(", ")
                == duckdb_query(source, get_sql_path(job).read_text()).column_names
            )
