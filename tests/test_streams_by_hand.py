"""Hand-worked cases for stream trims, time cuts and chunk order.

Rows are small enough to follow by eye; late rows, repeated times and runs
without odometry are among them."""

from __future__ import annotations

import os

import pytest

from roverlake import schemas as S
from roverlake.operators import motion as M
from roverlake.operators import trim as T
from roverlake.operators.ordered import RunTable
from roverlake.plans import kpis
from roverlake.sinks.stream_tables import write_stream_table

SEC = 1_000_000


def stream(spark, times, run="r"):
    """Odometry at the given seconds, in storage order, x growing by one."""
    return spark.createDataFrame([(run, i, t * SEC, float(i), 0.0, 0.0) for i, t in enumerate(times)], S.ODOMETRY)


def deltas(spark, rows, run="r"):
    return spark.createDataFrame([(run, i, t * SEC, dx) for i, (t, dx) in enumerate(rows)],
                                 "run_id STRING, seq BIGINT, t_us BIGINT, dx DOUBLE")


def runs(spark, *rows):
    return spark.createDataFrame(rows, "run_id STRING, until_s DOUBLE, from_s DOUBLE")


def seconds(df):
    return sorted(r.t_us // SEC for r in df.collect())


def test_movement_bounds_follow_storage_order(spark):
    # The first moving row is late: it is timed after the last one.
    logged = deltas(spark, [(1, 0.0), (9, 1.0), (3, 1.0), (5, 2.0), (6, -1.0)])
    row, = T.movement_bounds(stream(spark, [0]), logged).collect()
    assert (row.first_us, row.last_us, row.n_moving) == (9 * SEC, 5 * SEC, 3)


def test_movement_trims_keep_rows_timed_at_the_bounds(spark):
    logged = deltas(spark, [(1, 0.0), (2, 1.0), (4, 1.0), (5, 0.0)])
    bounds = RunTable.materialize(T.movement_bounds(stream(spark, [0]), logged), "test-bounds")
    rows = stream(spark, [1, 2, 2, 3, 4, 4, 5])
    assert seconds(T.trim_by_movement(rows, bounds, "start")) == [2, 2, 3, 4, 4, 5]
    assert seconds(T.trim_by_movement(rows, bounds, "end")) == [1, 2, 2, 3, 4, 4]


def test_elapsed_cuts(spark):
    odometry = stream(spark, [10, 12, 12, 13, 11, 15])
    wanted = runs(spark, ("r", 1.0, 2.0), ("silent", 1.0, None), ("off", 0.0, -1.0))
    cuts = {(r.run_id, r.which): r.cut_us for r in T.elapsed_cutoffs(odometry, wanted).collect()}
    assert cuts == {("r", "until"): 12 * SEC, ("r", "from"): 13 * SEC, ("silent", "until"): None}
    until = T.elapsed_cut_table(odometry, wanted, "until")
    assert seconds(T.trim_until_elapsed(odometry, until)) == [13, 15]  # both rows at 12 s go
    assert T.trim_until_elapsed(stream(spark, [1, 2], "silent"), until).count() == 0
    assert T.trim_until_elapsed(stream(spark, [1, 2], "off"), until).count() == 2
    assert seconds(T.trim_from_elapsed(odometry, T.elapsed_cut_table(odometry, wanted, "from"))) == [10, 11, 12, 12]


def test_elapsed_seconds_count_from_the_first_stored_row(spark):
    got = {r.seq: r.elapsed_s for r in M.elapsed_seconds(stream(spark, [5, 3, 8])).collect()}
    assert got == {0: 0.0, 1: -2.0, 2: 3.0}


def test_stream_tables_hold_few_files_per_run(spark, out_dir):
    rows = stream(spark, range(200)).unionByName(stream(spark, range(200), "other")).repartition(8)
    path = write_stream_table(rows, out_dir, "odometry")
    for run in ("r", "other"):
        assert len([x for x in os.listdir(f"{path}/run_id={run}") if x.endswith(".parquet")]) == 1
    assert spark.read.parquet(path).count() == 400


def test_neighbour_steps_hash_instead_of_sorting_all_rows(spark):
    assert "SortAggregate" not in M.step_distance(stream(spark, [1, 2]))._jdf.queryExecution().toString()


def test_fleet_report_reads_stored_kpis(spark, data_root, out_dir):
    small, path = os.path.join(data_root, "sf0.001"), os.path.join(out_dir, "kpis")
    kpis.run_kpis(spark, small, path)
    stored = {r.mode: r.distance_m for r in kpis.fleet_report(spark, small, path).collect()}
    assert stored == pytest.approx({r.mode: r.distance_m for r in kpis.fleet_report(spark, small).collect()})
