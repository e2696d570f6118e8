"""Physical plans stay in the JVM, prune columns at the scan and avoid single-task windows."""

from __future__ import annotations

import pytest

from stockpilot.plans import geography, planning, series
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [planning.monthly_plan, geography.reassign_warehouse, series.forecast_monthly_minority])
def test_no_python_evaluation(spark, job):
    text = _plan(job(spark, tables()))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    text = _plan(series.series_revenue(spark, tables()))
    scan = [line for line in text.splitlines() if "shipment_history" in line and "ReadSchema" in line]
    assert scan, text
    assert "row_no" not in scan[0] and "postal_code" not in scan[0]


def test_pareto_has_no_unpartitioned_window_over_series(spark):
    df = series.pareto_segments(spark, tables())
    text = _plan(df)
    for line in text.splitlines():
        if "Window [" in line and "sum(revenue" in line:
            assert "_part" in line, line
