"""The skew-safe ordered operators agree with plain whole-run windows,
whatever the bucket size and row order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roverlake.operators.ordered import dense_positions, with_next, with_previous

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60),
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=0, max_size=40, unique_by=lambda r: (r[0], r[1]))


def _frame(spark, rows):
    return spark.createDataFrame(rows, "run_id STRING, seq BIGINT, x DOUBLE")


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, bucket=st.integers(1, 8))
def test_with_previous_and_next_match_lag_and_lead(spark, rows, bucket):
    df = _frame(spark, rows)
    w = Window.partitionBy("run_id").orderBy("seq")
    want = {(r.run_id, r.seq): (r.p, r.n) for r in df.select(
        "run_id", "seq", F.lag("x").over(w).alias("p"), F.lead("x").over(w).alias("n")).collect()}
    prev = with_previous(df, ["x"], bucket_rows=bucket)
    nxt = with_next(df, ["x"], bucket_rows=bucket)
    got_p = {(r.run_id, r.seq): r.prev_x for r in prev.collect()}
    got_n = {(r.run_id, r.seq): r.next_x for r in nxt.collect()}
    assert got_p == {k: v[0] for k, v in want.items()}
    assert got_n == {k: v[1] for k, v in want.items()}


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, bucket=st.integers(1, 8))
def test_dense_positions_match_row_number(spark, rows, bucket):
    df = _frame(spark, rows)
    w = Window.partitionBy("run_id").orderBy("seq")
    want = {(r.run_id, r.seq): r.n for r in
            df.select("run_id", "seq", (F.row_number().over(w) - 1).alias("n")).collect()}
    got = {(r.run_id, r.seq): r.pos for r in
           dense_positions(df, "pos", bucket_rows=bucket).collect()}
    assert got == want


def test_first_row_flag_tells_null_value_from_no_previous(spark):
    df = _frame(spark, [("a", 0, None), ("a", 1, 2.0)])
    got = {r.seq: (r.has_prev, r.prev_x) for r in with_previous(df, ["x"]).collect()}
    assert got == {0: (False, None), 1: (True, None)}
