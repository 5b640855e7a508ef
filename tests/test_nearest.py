"""Nearest rows in time against a search through all rows of the run."""

from __future__ import annotations

import random

import pytest

from roverlake.operators.nearest import with_nearest


@pytest.mark.parametrize("stretch", [7, 1000])
def test_nearest_against_full_search(spark, stretch):
    rng = random.Random(stretch)
    runs = ["a", "b", "c", "only left", "ß "]
    left = [(rng.choice(runs), i, rng.choice([None] + [rng.randrange(-40, 120)] * 9)) for i in range(400)]
    logs = [(rng.choice(runs[:3] + runs[4:]), rng.choice([None] + [rng.randrange(0, 200, 5)] * 9), rng.choice(["x.log", "x.1.log"]), i) for i in range(90)]
    plain = [(rng.choice(["a", "only right"]), rng.randrange(80), i) for i in range(9)]
    found = with_nearest(spark.createDataFrame(left, "run_id string, seq long, t_us long").repartition(3), {
        "cloud": spark.createDataFrame(logs, "run_id string, t_us long, log string, seq long"),
        "pose": spark.createDataFrame(plain, "run_id string, t_us long, seq long")}, stretch)

    def nearest(run, t, table):
        mine = [r[1:] for r in table if r[0] == run and r[1] is not None]
        return min(mine, key=lambda r: (abs(r[0] - t), *r)) if t is not None and mine else None

    got = sorted((r.seq, r.run_id, r.t_us, r.cloud and tuple(r.cloud), r.pose and tuple(r.pose)) for r in found.collect())
    assert got == [(i, run, t, nearest(run, t, logs), nearest(run, t, plain)) for run, i, t in left]


def test_both_neighbours(spark):
    left = spark.createDataFrame([("a", t) for t in (0, 5, 6, 30)], "run_id string, t_us long")
    right = spark.createDataFrame([("a", 5, 2), ("a", 5, 1), ("a", 9, 4), ("a", 9, 3)], "run_id string, t_us long, seq long")
    found = {r.t_us: (r.p.before and r.p.before.seq, r.p.after and r.p.after.seq) for r in with_nearest(left, {"p": right}, 4, both=["p"]).collect()}
    assert found == {0: (None, 1), 5: (1, 3), 6: (1, 3), 30: (3, None)}


def test_stretches_are_sorted_once(spark):
    left = spark.createDataFrame([("a", 5, 1)], "run_id string, t_us long, seq long")
    found = with_nearest(left, {"p": left, "q": left}, both=["q"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Sort [" in line and "t_us" in line]) == 1


def test_stretches_are_listed_from_times_alone(spark):
    left = spark.createDataFrame([("a", 5, 1, "wide"), ("a", None, 2, None)], "run_id string, t_us long, seq long, text string")
    right = spark.createDataFrame([("a", 50)], "run_id string, t_us long")
    found = with_nearest(left, {"p": right, "q": right}, 10, both=["q"])
    assert found._jdf.queryExecution().executedPlan().toString().count("xxhash64") == 1  # whole rows are needed for one branch only
    assert sorted((r.seq, r.p and r.p.t_us, r.q and r.q.after.t_us) for r in found.collect()) == [(1, 50, 50), (2, None, None)]


def test_repeated_rows_and_rows_without_run(spark):
    left = spark.createDataFrame([("a", 5, 1), ("a", 5, 1), (None, 5, 2), (None, 50, 3)], "run_id string, t_us long, seq long")
    right = spark.createDataFrame([("a", 5, None), ("a", 5, 7), ("a", 5, 7), ("a", 8, None), ("a", 8, 2), (None, 6, 4)], "run_id string, t_us long, seq long")
    found = with_nearest(left, {"p": right}, 10, both=["p"]).collect()
    # Without a run, only rows of the same stretch are found.
    assert sorted((r.seq, r.p.before and tuple(r.p.before), r.p.after and tuple(r.p.after)) for r in found) == [
        (1, (5, None), (8, None)), (1, (5, None), (8, None)), (2, None, (6, 4)), (3, None, None)]
