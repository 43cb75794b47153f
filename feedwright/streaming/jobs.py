"""Streaming jobs over feed and topic archives.

Each job reads its inputs as streams from their first record, keeps offsets
and state in a checkpoint folder, and delivers to a sink. Run with the
default trigger (``availableNow``) a job processes what exists and stops; run
again on the same checkpoint it continues where it left off, so the sink
ends up with every record once however the input was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.envelope import as_long
from feedwright.operators.current_state import latest_versions
from feedwright.plans.current import current_state
from feedwright.plans.monitoring import all_feeds, hourly_volume
from feedwright.plans.sales import (
    JSON_FIELDS, NO_PREDICATES, SALES_COLUMNS, SalesInputs, SalesParams, decoded_sales_topics, join_sales, json_message,
    needed_rows, sales_inputs, sales_lines, text_message)
from feedwright.session import new_run_dir
from feedwright.sinks.tables import (
    ParquetTable, Target, batch_writer, read_batches, read_table, write_batch, write_table)
from feedwright.sinks.topics import ArchivedTopic, read_archived_topic, write_topic
from feedwright.sources.catalog import ACCOUNTS, FeedSpec
from feedwright.sources.feeds import Feeds
from feedwright.sources.topics import in_tasks
from feedwright.streaming.joins import join_recent, join_streams
from feedwright.streaming.runner import finish, run_batches, write_stream


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoints and writes its outputs."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(f"{self.root}/tables/{name}")

    def topic(self, topic: str) -> ArchivedTopic:
        return ArchivedTopic(topic, f"{self.root}/topics/{topic}")


def _paths(spark: SparkSession, paths: StreamPaths | None, name: str) -> StreamPaths:
    return paths or StreamPaths(new_run_dir(spark, name))


# ---------------------------------------------------------------------------
# Topic archive read

def read_topic_stream(feeds: Feeds, min_partitions: int | None = None) -> DataFrame:
    """Stream a topic archive from its earliest message, in at least ``min_partitions`` tasks."""
    planned = Feeds(feeds.spark, feeds.base).messages.rdd.getNumPartitions() if min_partitions else 0
    return in_tasks(feeds.messages, min_partitions, planned)


def topic_stream_read(spark: SparkSession, base: str, min_partitions: int = 20,
                      paths: StreamPaths | None = None, trigger: dict | None = None) -> DataFrame:
    """Every message of the archive exactly once, through a checkpointed stream."""
    paths = _paths(spark, paths, "topic-stream-read")
    target = paths.table("messages")
    q = write_stream(read_topic_stream(Feeds(spark, base, stream=True), min_partitions),
                     target, paths.checkpoint("messages"), trigger=trigger)
    finish(q)
    return read_table(spark, target)


# ---------------------------------------------------------------------------
# Header mirror

MIRROR_COLUMNS = ["HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID", "SOLD_TO_ORG_ID",
                  "ORDERED_DATE", "FLOW_STATUS_CODE"]


def order_headers_mirror(spark: SparkSession, base: str, mode: str = "append",
                         target: Target | None = None, paths: StreamPaths | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Stream six header columns of every header record into a table.

    ``append`` keeps every record once; ``overwrite`` replaces the table with
    each micro-batch, an explicit choice for mirrors of the latest batch only.
    """
    paths = _paths(spark, paths, "order-headers-mirror")
    target = target or paths.table("order_headers_mirror")
    headers = Feeds(spark, base, stream=True).order_headers.select(*MIRROR_COLUMNS)
    finish(write_stream(headers, target, paths.checkpoint("mirror"), mode, trigger))
    return read_table(spark, target)


# ---------------------------------------------------------------------------
# Sales view as a stream

def start_topic_stream(feeds: Feeds, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Decode each party and organisation message once, into a table that other streams read.

    Its refused rows, with their value and the reason, are the quarantine.
    """
    return write_stream(decoded_sales_topics(feeds), paths.table("topics"), paths.checkpoint("topics"), trigger=trigger)


def stream_inputs(feeds: Feeds, paths: StreamPaths, trigger: dict | None = None) -> tuple[SalesInputs, StreamingQuery]:
    """The eight streaming inputs, and the query that decodes the topics for two of them.

    With a trigger that stops, messages are decoded before this returns.
    """
    decoding = start_topic_stream(feeds, paths, trigger)
    if trigger is None or "processingTime" not in trigger:
        finish(decoding)
    topics = feeds.spark.readStream.schema(decoded_sales_topics(feeds).schema).parquet(paths.table("topics").path)
    return sales_inputs(feeds, topics), decoding


def join_sales_streams(inputs: SalesInputs, params: SalesParams, deliver: Callable[[DataFrame, int], None],
                       checkpoint: str, trigger: dict | None = None,
                       columns: list[str | Column] = SALES_COLUMNS) -> StreamingQuery:
    """Call ``deliver(rows, batch_id)`` with ``columns`` of the rows that each micro-batch adds to the sales view."""
    tasks = int(inputs.lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_streams(vars(needed_rows(inputs, params)), lambda found: join_sales(SalesInputs(**found), columns, tasks),
                        deliver, checkpoint, trigger)


def start_sales_stream(spark: SparkSession, base: str, paths: StreamPaths,
                       params: SalesParams = SalesParams(), mode: str = "append",
                       target: Target | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the sales-view stream and the stream that decodes topics for it; return both queries.

    All eight feeds are streams and all their rows are kept with no
    watermark, so a row is delivered when its last part arrives and nothing is
    ever dropped as late. A Parquet table gets a folder per micro-batch.
    """
    feeds = Feeds(spark, base, stream=True, max_files_per_trigger=max_files_per_trigger)
    inputs, decoding = stream_inputs(feeds, paths, trigger)
    deliver = batch_writer(target or paths.table("sales_lines"), mode)
    return join_sales_streams(inputs, params, deliver, paths.checkpoint("sales_lines"), trigger), decoding


def sales_lines_stream(spark: SparkSession, base: str, params: SalesParams = SalesParams(),
                       paths: StreamPaths | None = None, trigger: dict | None = None) -> DataFrame:
    """The sales view as a stream over all eight feeds, appended to the result table."""
    paths = _paths(spark, paths, "sales-lines-stream")
    for q in start_sales_stream(spark, base, paths, params, "append", trigger=trigger):
        finish(q)
    return read_batches(spark, paths.table("sales_lines").path, sales_lines(spark, base).schema)


def sales_lines_overwrite_per_batch(spark: SparkSession, base: str,
                                    params: SalesParams = SalesParams(),
                                    paths: StreamPaths | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales stream with a sink that replaces the table on every micro-batch.

    Only the rows the last micro-batch produced remain, and an empty batch
    empties the table: the behaviour of an overwrite sink on a stream.
    """
    paths = _paths(spark, paths, "sales-lines-overwrite")
    for q in start_sales_stream(spark, base, paths, params, "overwrite",
                                max_files_per_trigger=max_files_per_trigger):
        finish(q)
    return read_table(spark, paths.table("sales_lines"))


def _publish(spark: SparkSession, base: str, paths: StreamPaths, message: Column,
             params: SalesParams, topic: str, trigger: dict | None) -> DataFrame:
    feeds = Feeds(spark, base, stream=True)
    inputs, _ = stream_inputs(feeds, paths, trigger)
    target = paths.topic(topic)
    finish(join_sales_streams(inputs, params, lambda messages, i: write_topic(messages, target, i),
                              paths.checkpoint(topic), trigger, [message]))
    return read_archived_topic(spark, target).select("value").select(F.col("value").cast("string"))


def sales_lines_json_feed(spark: SparkSession, base: str, topic: str = "SALES.LINES.JSON",
                          paths: StreamPaths | None = None, trigger: dict | None = None) -> DataFrame:
    """Every unfiltered sales row published as one JSON message (nulls left out)."""
    paths = _paths(spark, paths, "sales-lines-json")
    return _publish(spark, base, paths, json_message(SALES_COLUMNS), NO_PREDICATES, topic, trigger)


def sales_lines_text_feed(spark: SparkSession, base: str, topic: str = "SALES.LINES.TEXT",
                          params: SalesParams = SalesParams(), paths: StreamPaths | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Every filtered sales row published as ``{v1, v2, ...}`` text."""
    paths = _paths(spark, paths, "sales-lines-text")
    return _publish(spark, base, paths, text_message(SALES_COLUMNS), params, topic, trigger)


def sales_lines_json_fields(spark: SparkSession, base: str, topic: str = "SALES.LINES.FIELDS",
                            params: SalesParams = SalesParams(), paths: StreamPaths | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Nine chosen fields of every filtered sales row, published as JSON."""
    paths = _paths(spark, paths, "sales-lines-fields")
    return _publish(spark, base, paths, json_message(JSON_FIELDS), params, topic, trigger)


# ---------------------------------------------------------------------------
# Monitoring

def change_volume_hourly(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Change records per feed, hour of change and operation, counted incrementally.

    The aggregate lives in the state store and every micro-batch rewrites the
    result table with the complete counts. There is no watermark, so a record
    is counted however late it arrives; the state is bounded by feeds x hours
    x operation types, not by the number of records.
    """
    paths = _paths(spark, paths, "change-volume-hourly")
    target = paths.table("change_volume_hourly")
    counts = hourly_volume(all_feeds(Feeds(spark, base, stream=True)))
    q = run_batches(counts, lambda b, _: write_table(b, target, "overwrite"),
                    paths.checkpoint("volume"), trigger, output_mode="complete")
    finish(q)
    return read_table(spark, target)


def dedupe_stream(df: DataFrame, event_time: str | None = None,
                  within: str | None = None) -> DataFrame:
    """Drop replayed copies from a stream.

    Without ``within`` the SHA-256 of every distinct record is remembered, so
    copies days apart are still removed. With an event-time column and a delay the state
    is bounded: copies are removed while they fall inside the watermark.
    """
    if within is None:
        record = F.to_json(F.struct(*[F.col(c).cast("string") for c in df.columns]))
        return df.withColumn("_record", F.unhex(F.sha2(record, 256))).dropDuplicates(["_record"]).drop("_record")
    return df.withWatermark(event_time, within).dropDuplicatesWithinWatermark()


def drop_replayed_changes_stream(spark: SparkSession, base: str,
                                 paths: StreamPaths | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """The order-line feed with replays removed, as a checkpointed stream."""
    paths = _paths(spark, paths, "drop-replays")
    target = paths.table("order_lines_distinct")
    lines = dedupe_stream(Feeds(spark, base, stream=True).order_lines)
    finish(write_stream(lines, target, paths.checkpoint("dedupe"), "append", trigger))
    return read_table(spark, target)


def sales_lines_bounded_state(spark: SparkSession, base: str, delay: str = "3 days",
                              horizon: str = "30 days", paths: StreamPaths | None = None,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Header-line stream join whose state is bounded by event-time watermarks.

    Event time is capture time. Replays are dropped within the watermark,
    and a line joins a header version captured at most ``horizon`` before it
    (or ``delay`` after it), so both sides' state can be evicted once the
    watermark passes. Unlike the unbounded join, late or far-apart pairs are
    dropped: the price of bounded state.
    """
    paths = _paths(spark, paths, "sales-bounded")
    feeds = Feeds(spark, base, stream=True, max_files_per_trigger=max_files_per_trigger)

    def captured(feed: DataFrame, columns: list[str]) -> DataFrame:
        # Records that differ in other columns only are no replays. Nulls are hashed too, else a value could change places with one.
        record = F.xxhash64(*[x for c in feed.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
        return (feed.select(*columns, F.timestamp_millis(as_long("current_ts")).alias("time"), record.alias("record"))
                    .filter(F.col("time").isNotNull()))

    headers = captured(feeds.order_headers, ["HEADER_ID", "ORDER_TYPE_ID", "SOLD_TO_ORG_ID", "SHIP_FROM_ORG_ID", "ORDERED_DATE"])
    lines = captured(feeds.order_lines, ["LINE_ID", "HEADER_ID", "ORDERED_ITEM", "ORDERED_QUANTITY", "UNIT_SELLING_PRICE",
                                         "FLOW_STATUS_CODE", "LAST_UPDATE_DATE"])

    def join(found: dict[str, DataFrame]) -> DataFrame:
        lines = found["lines"].drop("record").withColumnRenamed("time", "l_time")
        headers = found["headers"].drop("record").withColumnsRenamed({"HEADER_ID": "h_id", "time": "h_time"})
        return lines.join(headers, F.expr(
            f"HEADER_ID = h_id AND l_time >= h_time - INTERVAL {delay} "
            f"AND l_time <= h_time + INTERVAL {horizon}")).drop("h_id")

    inputs, target = {"lines": lines, "headers": headers}, paths.table("sales_bounded")
    finish(join_recent(inputs, {"lines": delay, "headers": horizon}, delay, join, batch_writer(target),
                       paths.checkpoint("bounded"), trigger))
    return read_batches(spark, target.path, join(inputs).schema)


# ---------------------------------------------------------------------------
# Keyed upsert

def merge_feed(changes: DataFrame, spec: FeedSpec, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest version of each key that a micro-batch changes, deletes included, in a folder per micro-batch.

    The newest version over all folders is the table's current state, whatever
    the order of the batches, and a batch that runs again replaces its folder.
    """
    return run_batches(changes, lambda b, i: write_batch(latest_versions(b, spec.keys, keep_deletes=True), path, i), checkpoint, trigger)


def upsert_accounts_target(spark: SparkSession, base: str, paths: StreamPaths | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the account feed, batch by batch, into a table keyed by CUST_ACCOUNT_ID.

    Inserts new keys, replaces rows with newer versions, removes keys on
    winning deletes; replays and reordering change nothing.
    """
    paths = _paths(spark, paths, "upsert-accounts")
    target = paths.table("accounts").path
    accounts = Feeds(spark, base, stream=True, max_files_per_trigger=max_files_per_trigger).accounts
    finish(merge_feed(accounts, ACCOUNTS, target, paths.checkpoint("upsert"), trigger))
    return current_state(read_batches(spark, target, ACCOUNTS.schema), ACCOUNTS)


# ---------------------------------------------------------------------------
# Activity bursts

def order_change_bursts_stream(spark: SparkSession, base: str, gap_ms: int | None = None,
                               paths: StreamPaths | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's line changes grouped into bursts, maintained as a stream.

    Replays are removed first, then records fall into event-time session
    windows per order. Session windows merge as records arrive in any order;
    there is no watermark, so no record is dropped as late, and every
    micro-batch rewrites the result table with the complete sessions. Spark's
    session windows are half-open, so they span one millisecond more than the
    gap: a gap of exactly ``gap_ms`` stays in the burst.
    """
    from feedwright.plans.versions import BURST_GAP_MS

    gap = BURST_GAP_MS if gap_ms is None else gap_ms
    paths = _paths(spark, paths, "order-change-bursts")
    target = paths.table("order_change_bursts")
    lines = dedupe_stream(Feeds(spark, base, stream=True,
                                max_files_per_trigger=max_files_per_trigger).order_lines)
    events = (lines.withColumn("_t", F.timestamp_millis(as_long("op_ts")))
                   .filter(F.col("_t").isNotNull() & F.col("HEADER_ID").isNotNull()))
    bursts = (events.groupBy("HEADER_ID", F.session_window("_t", f"{gap + 1} milliseconds"))
                    .agg(F.min("_t").alias("session_start"), F.max("_t").alias("session_end"),
                         F.count("*").alias("changes"),
                         F.size(F.collect_set("LINE_ID")).cast("bigint").alias("lines")))
    q = run_batches(bursts.select("HEADER_ID", "session_start", "session_end", "changes", "lines"),
                    lambda b, _: write_table(b, target, "overwrite"),
                    paths.checkpoint("bursts"), trigger, output_mode="complete")
    finish(q)
    return read_table(spark, target)
