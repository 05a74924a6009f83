"""Plan shape of every job: built-in expressions only, no pairing joins, pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from fundledger.catalog import JOBS
from fundledger.plans.ledger import LedgerInputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that write run their writes when called; their returned plans are reads of written tables.
READS_ONLY = [n for n in JOBS if n != "enrich_ledger_strict"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READS_ONLY)
def test_no_python_and_no_pairing_joins(spark, data_dir, name):
    text = plan_text(JOBS[name](spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_ingest_shape(spark, data_dir):
    inputs = LedgerInputs.at(spark, f"{data_dir}/sf0.001")
    text = plan_text(inputs.build_ledger())
    # The chart join stays in the scan's stage as a broadcast hash join.
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # Only the first coding line reaches the version exchange: no descriptions or line amounts.
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema") and "line_items" in line)
    assert "description" not in scan and "line_amount" not in scan


def test_reports_read_the_published_ledger_with_pruning(spark, data_dir):
    inputs = LedgerInputs.at(spark, f"{data_dir}/sf0.001")
    ledger = inputs.ledger()
    text = plan_text(ledger.filter("year >= 2022").select("year", "total"))
    assert "PartitionFilters: [isnotnull(year" in text
    assert "ReadSchema: struct<total:decimal(22,4)>" in text


def test_projections_do_not_sort_the_forecasts_that_they_sum(spark, data_dir):
    for name in ("income_expense_projection", "balance_projection"):
        assert "rangepartitioning" not in plan_text(JOBS[name](spark, f"{data_dir}/sf0.001")), name


def test_versions_are_not_sorted_before_their_exchange(spark, data_dir):
    text = plan_text(LedgerInputs.at(spark, f"{data_dir}/sf0.001").build_ledger())
    assert "Window (" in text and "WindowGroupLimit" not in text
