"""Hand-worked trim and KPI cases on one small run.

The run lasts 0 to 7 s, one sample a second.  Deltas are derived from
odometry (the run has no logged deltas): the first movement (dx > 0) is at
2 s and the last at 5 s.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from roverlake import schemas as S
from roverlake.operators import gps as G
from roverlake.operators import kpis as K
from roverlake.operators import motion as M

XS = [0, 0, 3, 6, 6, 7, 5, 5]
YS = [0, 0, 4, 8, 8, 10, 10, 10]
ZS = [0, 0, 0, 0, 12, 14, 14, 14]
SEC = 1_000_000


def odometry(spark, xs=XS, run="r"):
    rows = [(run, i, i * SEC, float(x), float(y), float(z)) for i, (x, y, z) in
            enumerate(zip(xs, YS, ZS))]
    return spark.createDataFrame(rows, S.ODOMETRY)


def no_deltas(spark):
    return spark.createDataFrame([], S.ODOMETRY_DELTA)


def runs(spark, until_s=None, from_s=None, run="r", mode="remote_controlled"):
    return spark.createDataFrame(
        [(run, mode, until_s, from_s, "site", "rover", 0, "rock", None)], S.ROVER_RUNS)


def kpis(spark, **cuts):
    return K.run_kpis(odometry(spark), no_deltas(spark), runs(spark, **cuts)).collect()[0]


def test_untrimmed_distance_and_time(spark):
    row = M.average_speed(odometry(spark)).collect()[0]
    assert row.distance_m == pytest.approx(27.0)
    assert row.drive_s == pytest.approx(7.0)


def test_nan_coordinate_removes_both_adjacent_steps(spark):
    xs = list(XS)
    xs[3] = math.nan
    row = M.average_speed(odometry(spark, xs)).collect()[0]
    assert row.distance_m == pytest.approx(10.0)
    assert row.drive_s == pytest.approx(7.0)


def test_movement_trim(spark):
    row = kpis(spark)
    assert (row.n_samples, row.distance_m, row.drive_s) == (4, pytest.approx(20.0), 3.0)
    assert row.speed_mps == pytest.approx(20.0 / 3.0)


def test_start_cut_drops_the_first_sample_past_the_threshold(spark):
    row = kpis(spark, until_s=2.0)
    assert (row.n_samples, row.distance_m, row.drive_s) == (2, pytest.approx(3.0), 1.0)


def test_end_cut(spark):
    row = kpis(spark, from_s=3.0)
    assert (row.n_samples, row.distance_m, row.drive_s) == (2, pytest.approx(5.0), 1.0)


def test_end_cut_leaving_one_sample_has_no_speed(spark):
    row = kpis(spark, from_s=2.0)
    assert (row.n_samples, row.distance_m, row.drive_s, row.speed_mps) == (1, 0.0, 0.0, None)


@pytest.mark.parametrize("from_s", [0.0, 99.0])
def test_end_cut_off_or_unreached_removes_nothing(spark, from_s):
    row = kpis(spark, from_s=from_s)
    assert (row.n_samples, row.distance_m, row.drive_s) == (4, pytest.approx(20.0), 3.0)


def test_unreached_start_cut_keeps_nothing(spark):
    row = kpis(spark, until_s=99.0)
    assert (row.n_samples, row.distance_m, row.drive_s, row.speed_mps) == (0, 0.0, None, None)


def test_run_without_movement_is_reported_empty(spark):
    still = odometry(spark, [1] * 8)
    row = K.run_kpis(still, no_deltas(spark), runs(spark)).collect()[0]
    assert (row.n_samples, row.distance_m, row.drive_s) == (0, 0.0, None)


def test_logged_deltas_take_precedence(spark):
    # Logged deltas say the rover moved only at 3 s and 4 s.
    deltas = spark.createDataFrame(
        [("r", i, i * SEC, 1.0 if i in (3, 4) else 0.0, 0.0, 0.0) for i in range(8)],
        S.ODOMETRY_DELTA)
    row = K.run_kpis(odometry(spark), deltas, runs(spark)).collect()[0]
    assert (row.n_samples, row.distance_m, row.drive_s) == (2, pytest.approx(12.0), 1.0)


def test_nan_delta_is_not_movement(spark):
    deltas = spark.createDataFrame(
        [("r", i, i * SEC, math.nan if i == 1 else (1.0 if i in (3, 4) else 0.0), 0.0, 0.0)
         for i in range(8)], S.ODOMETRY_DELTA)
    row = K.run_kpis(odometry(spark), deltas, runs(spark)).collect()[0]
    assert row.n_samples == 2


def test_run_missing_from_catalogue_gets_no_cuts(spark):
    row = K.run_kpis(odometry(spark), no_deltas(spark), runs(spark, until_s=2.0, run="other")) \
        .collect()[0]
    assert (row.run_id, row.n_samples) == ("r", 4)


# --- The GPS report: elapsed time counts from the first sample left after
# the start trim, and the start cut is ignored. ---------------------------

def statuses(spark, types):
    rows = [("r", i, int((1.5 + i) * SEC), t) for i, t in enumerate(types)]
    return spark.createDataFrame(rows, S.GPS_SOLUTION)


def gps_positions(spark):
    rows = [("r", i, i * SEC, float(x), float(y), float(z)) for i, (x, y, z) in
            enumerate(zip(XS, YS, ZS))]
    return spark.createDataFrame(rows, S.GPS_POSITION)


def report(spark, types, **cuts):
    return K.gps_odometry_report(odometry(spark), no_deltas(spark), gps_positions(spark),
                                 statuses(spark, types), runs(spark, **cuts)).collect()[0]


FLOAT_FIX_FLOAT_FIX = ["RTK_FLOAT", "RTK_FIXED", "RTK_FLOAT", "RTK_FIXED"]


def test_report_end_cut_counts_from_first_moving_sample(spark):
    row = report(spark, ["RTK_FIXED"] * 4, from_s=2.0)
    assert (row.n_samples, row.distance_m, row.drive_s) == (3, pytest.approx(17.0), 2.0)


def test_report_ignores_start_cut(spark):
    row = report(spark, ["RTK_FIXED"] * 4, until_s=2.0)
    assert row.n_samples == 4


def test_gps_cut_at_first_loss_after_trims(spark):
    row = report(spark, FLOAT_FIX_FLOAT_FIX)
    assert (row.gps_n_samples, row.gps_distance_m) == (2, pytest.approx(5.0))


def test_gps_all_fixed_keeps_everything_trimmed(spark):
    row = report(spark, ["RTK_FIXED"] * 4)
    assert (row.gps_n_samples, row.gps_distance_m) == (4, pytest.approx(20.0))


def test_null_status_counts_as_loss(spark):
    row = report(spark, ["RTK_FIXED", None, "RTK_FIXED", "RTK_FIXED"])
    assert (row.gps_n_samples, row.gps_distance_m) == (1, 0.0)


def test_status_intervals_and_codes(spark):
    trimmed = statuses(spark, FLOAT_FIX_FLOAT_FIX).where("t_us BETWEEN 2000000 AND 5000000")
    got = sorted((r.start_us, r.end_us, r.position_type, r.code)
                 for r in G.status_intervals(trimmed).collect())
    assert got == [(2_500_000, 3_500_000, "RTK_FIXED", 0), (3_500_000, 4_500_000, "RTK_FLOAT", 1)]


# --- Mode totals over recorded per-run KPIs. ------------------------------

RECORDED = [
    ("1", "autonomous", 2.8762199704585223, 235.915938, 0.012191715383207903),
    ("2", "remote_controlled", 51.97108472359928, 1220.109951, 0.04259541091440478),
    ("3", "remote_controlled", 31.263807752794328, 618.233262, 0.05056959836107027),
    ("4", "remote_controlled", 20.178856773437573, 329.382793, 0.06126263181403521),
    ("5", "autonomous", 2.564581719323659, 235.006856, 0.010912795324250706),
    ("6", "remote_controlled", 132.0252413378151, 797.442584, 0.16556081150767224),
]


def test_fleet_report_weights_speed_by_time(spark):
    kpi = spark.createDataFrame([Row(run_id=r, n_samples=10, distance_m=d, drive_s=s,
                                     drive_min=s / 60, speed_mps=v)
                                 for r, _, d, s, v in RECORDED])
    cat = spark.createDataFrame([(r, m, None, None, "s", "r", 0, "rock", None)
                                 for r, m, *_ in RECORDED], S.ROVER_RUNS)
    got = {r.mode: r for r in K.fleet_report(K.with_mode(kpi, cat)).collect()}
    remote, auto = got["remote_controlled"], got["autonomous"]
    assert remote.distance_m == pytest.approx(235.438990588, abs=1e-9)
    assert remote.drive_s == pytest.approx(2965.168590, abs=1e-9)
    assert remote.speed_mps == pytest.approx(0.079401553, abs=1e-9)
    assert auto.distance_m == pytest.approx(5.440801690, abs=1e-9)
    assert auto.drive_s == pytest.approx(470.922794, abs=1e-9)
    assert auto.speed_mps == pytest.approx(0.011553490, abs=1e-9)


def test_unknown_modes_count_as_autonomous(spark):
    kpi = spark.createDataFrame([Row(run_id=r, n_samples=1, distance_m=1.0, drive_s=1.0,
                                     drive_min=1 / 60, speed_mps=1.0) for r in "abc"])
    cat = spark.createDataFrame([(r, m, None, None, "s", "r", 0, "rock", None) for r, m in
                                 [("a", "Remote_Controlled"), ("b", "teleop "), ("c", None)]],
                                S.ROVER_RUNS)
    got = K.fleet_report(K.with_mode(kpi, cat)).collect()
    assert [(r.mode, r.n_runs) for r in got] == [("autonomous", 3)]
