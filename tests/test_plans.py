"""Plan checks: the KPI and trim jobs run entirely as built-in expressions,
with no Python evaluation, no Cartesian product or nested-loop join, and no
window or exchange that puts all rows in one partition."""

from __future__ import annotations

import os

import pytest

from roverlake.operators import kpis as K
from roverlake.operators import trim as T
from roverlake.plans import gps, kpis, quality
from roverlake.tables import TableSet

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TableSet(spark, os.path.join(data_root, "sf0.001"))


def test_kpi_plan_is_builtin_and_partitioned(tables):
    t = tables
    bounds = T.bundle_bounds(t.odometry, t.odometry_delta, t.rover_runs)
    text = plan_text(K.run_kpis_with(t.odometry, bounds))
    assert not [f for f in FORBIDDEN if f in text], text
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [
    kpis.trajectory, kpis.traveled_distance, kpis.drive_time,
    gps.status_intervals, gps.trim_at_fix_loss, quality.run_data_quality, quality.idle_time])
def test_job_plans_avoid_python_and_cross_products(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [f for f in FORBIDDEN if f in text], text
