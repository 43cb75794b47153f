"""Streams give the batch result however the input is cut and restarted."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwright.operators.current_state import distinct_records
from feedwright.operators.relational import join_on, join_using
from feedwright.plans import monitoring, sales
from feedwright.sources.catalog import FEEDS
from feedwright.sources.feeds import Feeds
from feedwright.sources.topics import ArchiveSource, read_topic
from feedwright.streaming import jobs

from compare import assert_same_bag, spark_to_pandas

TABLES = ["order_lines", "order_headers", "accounts", "item_master", "order_types",
          "order_type_names", "topic_messages", "schema_registry"]


def write_parts(src: str, dst: str, name: str, masks) -> None:
    """Copy table ``name`` as a folder of part files, one per boolean mask."""
    table = pq.read_table(f"{src}/{name}.parquet")
    folder = f"{dst}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i, mask in enumerate(masks(table)):
        pq.write_table(table.filter(mask), f"{folder}/part-{i:03d}.parquet")


def whole(table):
    return [pa.array([True] * table.num_rows)]


def modulo(column: str, n: int):
    """Split rows by the numeric value of ``column`` modulo ``n`` (nulls go with 0)."""
    def masks(table):
        values = pd.to_numeric(table.column(column).to_pandas()).fillna(0).astype("int64")
        return [pa.array((values % n == k).tolist()) for k in range(n)]
    return masks


@pytest.fixture()
def staged(tmp_path):
    return str(tmp_path / "feeds")


def test_mirror_across_restarts(spark, sf001, staged, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path / "run"))
    write_parts(sf001, staged, "order_headers", lambda t: modulo("HEADER_ID", 3)(t)[:1])
    jobs.order_headers_mirror(spark, staged, paths=paths)
    # More files arrive; the job resumes on the same checkpoint.
    write_parts(sf001, f"{staged}/more", "order_headers", lambda t: modulo("HEADER_ID", 3)(t)[1:])
    for i, f in enumerate(sorted(os.listdir(f"{staged}/more/order_headers.parquet"))):
        os.replace(f"{staged}/more/order_headers.parquet/{f}", f"{staged}/order_headers.parquet/late-{i}.parquet")
    got = jobs.order_headers_mirror(spark, staged, paths=paths)
    want = Feeds(spark, sf001).order_headers.select(*jobs.MIRROR_COLUMNS)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_overwrite_sink_keeps_the_last_batch(spark, sf001, staged, tmp_path):
    write_parts(sf001, staged, "order_headers", modulo("HEADER_ID", 3))
    paths = jobs.StreamPaths(str(tmp_path / "run"))
    target = paths.table("mirror")
    feeds = Feeds(spark, staged, stream=True, max_files_per_trigger=1)
    q = jobs.write_stream(feeds.order_headers.select(*jobs.MIRROR_COLUMNS), target,
                          paths.checkpoint("m"), "overwrite")
    jobs.finish(q)
    got = spark.read.parquet(target.path)
    last = spark.read.parquet(f"{staged}/order_headers.parquet/part-002.parquet").select(*jobs.MIRROR_COLUMNS)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(last))


def test_topic_stream_reads_every_message_once(spark, sf001, staged, tmp_path):
    write_parts(sf001, staged, "topic_messages", modulo("offset", 2))
    got = jobs.topic_stream_read(spark, staged, min_partitions=20,
                                 paths=jobs.StreamPaths(str(tmp_path / "run")))
    want = Feeds(spark, sf001).messages
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_sales_stream_with_staggered_arrival_equals_batch(spark, sf0001, staged, tmp_path):
    # Batch 1: even headers and the lines of odd orders; batch 2: the rest.
    # Every matching pair spans both batches.
    for name in TABLES:
        if name == "order_headers":
            write_parts(sf0001, staged, name, modulo("HEADER_ID", 2))
        elif name == "order_lines":
            write_parts(sf0001, staged, name, lambda t: list(reversed(modulo("HEADER_ID", 2)(t))))
        else:
            write_parts(sf0001, staged, name, whole)
    paths = jobs.StreamPaths(str(tmp_path / "run"))
    for q in jobs.start_sales_stream(spark, staged, paths, max_files_per_trigger=1):
        jobs.finish(q)
    got = spark.read.parquet(paths.table("sales_lines").path)
    want = sales.sales_lines(spark, sf0001)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_sales_stream_joins_late_parts_of_every_feed_in_batches(spark, sf0001, staged, tmp_path):
    splits = {"order_lines": "LINE_ID", "order_headers": "HEADER_ID", "topic_messages": "offset"}
    for name in TABLES:
        write_parts(sf0001, staged, name, whole if name == "schema_registry" else modulo(splits.get(name, "current_ts"), 3))
    paths = jobs.StreamPaths(str(tmp_path / "run"))
    view, decoding = jobs.start_sales_stream(spark, staged, paths, max_files_per_trigger=1)
    jobs.finish(decoding)
    jobs.finish(view)
    assert len(view.recentProgress) > 2
    assert not any(p["stateOperators"] for p in view.recentProgress)  # no row is looked up by itself in a state store
    again = jobs.sales_lines_stream(spark, staged, paths=paths)  # nothing is new, so nothing is added
    assert_same_bag(spark_to_pandas(again), spark_to_pandas(sales.sales_lines(spark, sf0001)))
    assert again.columns == sales.SALES_COLUMNS


def test_hourly_volume_stream_equals_batch(spark, sf001, staged, tmp_path):
    for name in TABLES:
        write_parts(sf001, staged, name, modulo("scn", 2) if name not in
                    ("topic_messages", "schema_registry") else whole)
    got = jobs.change_volume_hourly(spark, staged, paths=jobs.StreamPaths(str(tmp_path / "run")),
                                    trigger=None)
    want = monitoring.change_volume_hourly_batch(spark, sf001)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_upsert_of_an_empty_feed(spark, sf001, staged, tmp_path):
    write_parts(sf001, staged, "accounts", lambda t: [pa.array([False] * t.num_rows)])
    assert jobs.upsert_accounts_target(spark, staged, paths=jobs.StreamPaths(str(tmp_path / "run"))).count() == 0


def test_one_dominant_key_fills_several_state_partitions(spark, tmp_path):
    """Orders made up for the test: nearly all are of one type."""
    orders = [(i, 1.0 if i % 50 else 2.0) for i in range(400)] + [(0, 1.0)] * 2
    spark.createDataFrame(orders, "id int, type double").write.parquet(f"{tmp_path}/orders")
    types = [(1.0, "a"), (1.0, "b"), (2.0, "c"), (3.0, "d")]
    spark.createDataFrame(types, "type double, name string").write.parquet(f"{tmp_path}/types")
    read = lambda reader, name, schema: reader.schema(schema).parquet(f"{tmp_path}/{name}")
    sides = lambda reader: (read(reader, "orders", "id int, type double"), read(reader, "types", "type double, name string"))
    joined = join_using(*sides(spark.readStream), "type", salts=16).withColumn("task", F.spark_partition_id())
    target = jobs.StreamPaths(str(tmp_path)).table("out")
    jobs.finish(jobs.write_stream(joined, target, f"{tmp_path}/checkpoint"))
    got = spark.read.parquet(target.path)
    assert sorted(got.drop("task").collect()) == sorted(join_using(*sides(spark.read), "type").collect())
    assert got.filter("type = 1").select("task").distinct().count() > 3
    assert join_on(*sides(spark.read), "type", "type", salts=4).count() == got.count()


def test_files_enough_need_no_exchange(spark, tmp_path):
    archive = str(tmp_path / "topic")
    messages = spark.range(90).selectExpr("cast(null as binary) key", "cast(null as binary) value", "'T' topic", "0 partition", "id offset",
                                          "current_timestamp() timestamp", "0 timestampType")
    messages.repartition(30).write.parquet(archive)
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # a task per file
    try:
        plan = lambda least: read_topic(spark, ArchiveSource(archive), "T", min_partitions=least)._jdf.queryExecution().analyzed().toString()
        assert "Repartition" not in plan(20) and "Repartition" in plan(40)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_replay_removal_stream_equals_distinct(spark, sf001, staged, tmp_path):
    write_parts(sf001, staged, "order_lines", modulo("current_ts", 2))
    got = jobs.drop_replayed_changes_stream(spark, staged,
                                            paths=jobs.StreamPaths(str(tmp_path / "run")))
    want = distinct_records(Feeds(spark, sf001).order_lines)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_current_view_stream_equals_batch_current_view(spark, sf0001, staged, tmp_path):
    from feedwright.streaming.current_view import current_sales_lines_stream
    for name in TABLES:
        if name in ("topic_messages", "schema_registry"):
            write_parts(sf0001, staged, name, whole)
        else:
            write_parts(sf0001, staged, name, modulo("current_ts", 3))
    got = current_sales_lines_stream(spark, staged, root=str(tmp_path / "view"),
                                     max_files_per_trigger=1,
                                     params=sales.SalesParams(since="2021-01-01"))
    want = sales.sales_view(sales.sales_inputs(Feeds(spark, sf0001)).current(),
                            sales.SalesParams(since="2021-01-01"), with_line_id=True)
    assert got.count() > 0
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(want))


def test_bounded_state_join_only_drops_pairs(spark, sf001, tmp_path):
    got = jobs.sales_lines_bounded_state(spark, sf001, paths=jobs.StreamPaths(str(tmp_path / "run")))
    feeds = Feeds(spark, sf001)
    lines = distinct_records(feeds.order_lines).select("LINE_ID", "HEADER_ID", "current_ts")
    headers = distinct_records(feeds.order_headers).select(
        F.col("HEADER_ID").alias("h_id"), F.col("current_ts").alias("h_ts"))
    exact = lines.join(headers, lines["HEADER_ID"] == headers["h_id"]).select("LINE_ID", "HEADER_ID")
    assert got.count() > 0
    assert got.select("LINE_ID", "HEADER_ID").exceptAll(exact).count() == 0


def test_bounded_state_join_keeps_the_edges_of_its_time_range(spark, sf001, staged, tmp_path):
    """A header captured at one time, and lines made up around both ends of the range."""
    day, at = 86_400_000, 1_700_000_000_000
    offsets = {1.0: -3 * day - 1, 2.0: -3 * day, 3.0: 0, 4.0: 30 * day, 5.0: 30 * day + 1}

    def write(name, rows):
        schema = FEEDS[name].schema
        full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{staged}/{name}.parquet")

    write("order_headers", [{"HEADER_ID": 9.0, "current_ts": str(at)}])
    write("order_lines", [{"LINE_ID": k, "HEADER_ID": 9.0, "current_ts": str(at + v)} for k, v in offsets.items()])
    got = jobs.sales_lines_bounded_state(spark, staged, paths=jobs.StreamPaths(str(tmp_path / "run")))
    assert sorted(r.LINE_ID for r in got.collect()) == [2.0, 3.0, 4.0]


def test_bounded_state_join_over_several_batches(spark, staged, tmp_path):
    """Made-up captures: a replay, a row behind the watermark, and what is still kept after it moved."""
    day, start = 86_400_000, 1_700_000_000_000

    def write(name, rows):
        schema = FEEDS[name].schema
        full = [tuple(({k: float(v) for k, v in r.items()} | {"current_ts": str(start + r["day"] * day)}).get(c)
                      for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{staged}/{name}.parquet")

    def run():
        got = jobs.sales_lines_bounded_state(spark, staged, paths=jobs.StreamPaths(str(tmp_path / "run")))
        return sorted((r.LINE_ID, r.HEADER_ID) for r in got.collect())

    write("order_headers", [{"HEADER_ID": 1, "day": 0}, {"HEADER_ID": 2, "day": 60}])
    write("order_lines", [{"LINE_ID": 10, "HEADER_ID": 1, "day": 1}, {"LINE_ID": 20, "HEADER_ID": 2, "day": 60}])
    assert run() == [(10, 1), (20, 2)]
    # The watermark is at day 57: the first line is late, the second a replay, the third meets a kept header.
    write("order_lines", [{"LINE_ID": 11, "HEADER_ID": 1, "day": 2}, {"LINE_ID": 20, "HEADER_ID": 2, "day": 60},
                          {"LINE_ID": 21, "HEADER_ID": 2, "day": 61}])
    assert run() == [(10, 1), (20, 2), (21, 2)]
    write("order_headers", [{"HEADER_ID": 2, "day": 62}])
    assert run() == [(10, 1), (20, 2), (20, 2), (21, 2), (21, 2)]
    kept = spark.read.parquet(str(tmp_path / "run" / "checkpoints" / "bounded" / "recent" / "0"))
    assert kept.filter("input = 'headers'").count() == 2 and kept.filter("input = 'lines'").count() == 2
    assert not (tmp_path / "run" / "checkpoints" / "bounded" / "state").exists()


def test_overwrite_sales_sink_keeps_the_last_batch(spark, sf0001, staged, tmp_path):
    for name in TABLES:
        if name == "order_lines":
            write_parts(sf0001, staged, name, modulo("HEADER_ID", 2))
        else:
            write_parts(sf0001, staged, name, whole)
    got = jobs.sales_lines_overwrite_per_batch(spark, staged, max_files_per_trigger=1,
                                               paths=jobs.StreamPaths(str(tmp_path / "run")))
    # The second micro-batch brings the lines of odd orders only.
    odd = sales.sales_lines(spark, sf0001).filter(F.pmod(F.col("HEADER_ID"), F.lit(2.0)) == 1)
    assert_same_bag(spark_to_pandas(got), spark_to_pandas(odd))


@pytest.mark.parametrize("job", [
    "sales_lines_json_feed",
    "sales_lines_overwrite_per_batch",
    "sales_lines_json_fields",
    "sales_lines_text_feed",
])
def test_sales_jobs_join_without_a_state_store(spark, sf0001, tmp_path, job):
    getattr(jobs, job)(spark, sf0001, paths=jobs.StreamPaths(str(tmp_path / "run")))
    kept = [os.path.join(at, d) for at, folders, _ in os.walk(tmp_path / "run" / "checkpoints") for d in folders]
    assert any(d.endswith("/rows") for d in kept) and not any(d.endswith("/state/0") for d in kept)
