"""Jobs that store tables: the KPI table, rejects, incremental ingest and
run-partitioned stream tables."""

from __future__ import annotations

import os

import pytest

from roverlake.plans import ingest, kpis, sensors


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_run_kpis_stores_the_kpi_table(spark, small, out_dir):
    path = os.path.join(out_dir, "kpis")
    got = kpis.run_kpis(spark, small, path)
    assert sorted(r.run_id for r in got.collect()) == \
        sorted(r.run_id for r in spark.read.parquet(path).collect())


def test_rerun_of_incremental_ingest_finds_nothing_pending(spark, small, out_dir):
    first = ingest.ingest_incremental(spark, small, out_dir)
    n_first = first.count()
    assert n_first > 0
    converted = spark.read.parquet(os.path.join(out_dir, "odometry"))
    assert converted.count() > 0
    assert ingest.ingest_incremental(spark, small, out_dir).count() == 0
    # The second run converted nothing more.
    assert spark.read.parquet(os.path.join(out_dir, "odometry")).count() == converted.count()


def test_depth_shape_rejects_are_stored_and_strict_mode_fails(spark, data_root, out_dir):
    odd = os.path.join(data_root, "odd")
    result = sensors.validate_depth_shape(spark, odd, out_dir)
    n_bad = result.where("NOT valid").count()
    rejects = spark.read.parquet(os.path.join(out_dir, "_rejects"))
    assert rejects.count() == n_bad
    if n_bad:
        with pytest.raises(Exception, match="invalid depth frame"):
            sensors.validate_depth_shape(spark, odd, strict=True)


def test_stream_tables_rerun_overwrites_partitions(spark, small, out_dir):
    first = {(r.stream, r.run_id): r.n_rows for r in
             ingest.write_stream_tables(spark, small, out_dir).collect()}
    second = {(r.stream, r.run_id): r.n_rows for r in
              ingest.write_stream_tables(spark, small, out_dir).collect()}
    assert first == second
