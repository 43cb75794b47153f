"""Current state, point-in-time state, snapshot diffs and merges of change feeds."""

from __future__ import annotations

import random

import pytest

from feedwright.operators.current_state import distinct_records, latest_versions
from feedwright.sinks.tables import read_batches, write_batch

from compare import assert_same_bag, spark_to_pandas

SCHEMA = "K bigint, V string, table string, scn string, op_type string, op_ts string"

# Change records made up for the test: replays, '9' < '10' as numbers, a delete
# and a revival, ties broken by op_ts, a null key and a non-numeric scn.
ROWS = [
    (1, "a", "t", "9", "I", "100"),
    (1, "b", "t", "10", "U", "90"),
    (1, "b", "t", "10", "U", "90"),
    (2, "x", "t", "5", "I", "10"),
    (2, "x", "t", "6", "D", "11"),
    (3, "p", "t", "5", "I", "10"),
    (3, "q", "t", "6", "D", "11"),
    (3, "r", "t", "7", "U", "12"),
    (4, "m", "t", "5", "U", "10"),
    (4, "n", "t", "5", "U", "20"),
    (None, "z", "t", "99", "I", "1"),
    (5, "s", "t", "not-a-number", "U", "50"),
    (5, "t", "t", "1", "U", "5"),
]


def test_latest_versions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.K: r.V for r in latest_versions(df, ["K"]).collect()}
    assert got == {1: "b", 3: "r", 4: "n", 5: "t"}


def test_order_and_replays_do_not_matter(spark):
    rows = list(ROWS) + ROWS[:4]
    random.Random(1).shuffle(rows)
    a = latest_versions(spark.createDataFrame(rows, SCHEMA).repartition(3), ["K"])
    b = latest_versions(spark.createDataFrame(ROWS, SCHEMA), ["K"])
    assert_same_bag(spark_to_pandas(a), spark_to_pandas(b))


def test_a_batch_that_runs_twice_leaves_its_rows_once(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_batches(spark, path, spark.range(1).schema).count() == 0
    for batch, rows in ((0, 3), (1, 4), (1, 4)):
        write_batch(spark.range(rows), path, batch)
    got = read_batches(spark, path, spark.range(1).schema)
    assert got.columns == ["id"] and got.count() == 7


def test_replays_are_compared_in_more_tasks_as_the_input_grows(spark):
    feed = lambda splits: spark.range(0, 600, 1, splits).selectExpr("cast(id % 200 as double) k", "nullif(id % 2, 1) v")
    small, large = (distinct_records(feed(n)) for n in (2, 6))
    assert large.rdd.getNumPartitions() == 3 * small.rdd.getNumPartitions()
    assert small.count() == large.count() == 200
