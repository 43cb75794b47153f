"""Frames, decoding, quarantine, compaction and encoding of topic messages."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from feedwright.operators import decode, encode
from feedwright.operators.decode import decode_topic
from feedwright.plans import topics
from feedwright.sinks.topics import ArchivedTopic, read_archived_topic, write_topic

TOPIC = "TEST.T"


def test_nested_columns_survive_a_topic(spark):
    rows = spark.sql("""SELECT 1L AS id, array('a', NULL) AS tags, map('k', DATE'2024-05-06') AS days,
        named_struct('price', 1.25BD, 'at', TIMESTAMP'2024-05-06 07:08:09') AS inner UNION ALL SELECT 2L, NULL, NULL, NULL""")
    schema = encode.record_schema(rows, rows.columns, ["id"])
    out = encode.encode_topic(rows, rows.columns, schema, 7)
    msgs = out.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("T").alias("topic"), F.lit(0).alias("partition"),
                      F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    reg = encode.registry_rows(spark, [("T-value", 1, 7, schema)])
    assert decode_topic(msgs, reg, "T", on_error="fail").select(*rows.columns).orderBy("id").collect() == rows.orderBy("id").collect()


def test_every_value_is_decoded_or_quarantined(spark, sf001):
    q = topics.quarantine_bad_messages(spark, sf001).select("topic", "partition", "offset")
    good = (topics.decode_party_topic(spark, sf001).select(F.lit(topics.PARTY_TOPIC).alias("topic"), "partition", "offset")
            .unionByName(topics.decode_org_unit_topic(spark, sf001)
                         .select(F.lit(topics.ORG_UNIT_TOPIC).alias("topic"), "partition", "offset")))
    msgs = topics.Feeds(spark, sf001).messages.filter(F.col("value").isNotNull())
    assert q.join(good, ["topic", "partition", "offset"]).count() == 0
    assert q.count() + good.count() == msgs.count()


def test_masked_feed_has_no_addresses(spark, sf001):
    m = topics.masked_party_feed(spark, sf001)
    assert m.filter(F.col("EMAIL_ADDRESS").contains("@")).count() == 0
    raw = topics.decode_party_topic(spark, sf001).filter(F.col("EMAIL_ADDRESS").isNotNull()).first()
    want = hashlib.sha256(raw.EMAIL_ADDRESS.strip().lower().encode()).hexdigest()
    got = m.filter((F.col("partition") == raw.partition) & (F.col("offset") == raw.offset)).first()
    assert got.EMAIL_ADDRESS == want


def test_read_tables_by_prefix_and_archive_reader(spark, sf001):
    from feedwright.sources.topics import ArchiveSource, read_tables, read_topic
    feeds = topics.Feeds(spark, sf001)
    tables = read_tables(feeds.messages, feeds.registry, "OPSDB.")
    assert set(tables) == {topics.PARTY_TOPIC, topics.ORG_UNIT_TOPIC}
    assert "BUSINESS_GROUP_ID" in tables[topics.ORG_UNIT_TOPIC].columns
    assert tables[topics.PARTY_TOPIC].count() == topics.decode_party_topic(spark, sf001).count()
    archived = read_topic(spark, ArchiveSource(f"{sf001}/topic_messages.parquet"),
                          topics.PARTY_TOPIC, stream=False, min_partitions=5)
    assert archived.rdd.getNumPartitions() == 5
    assert archived.count() == feeds.messages.filter(F.col("topic") == topics.PARTY_TOPIC).count()


def test_convert_timestamps(spark):
    from feedwright.functions.times import convert_timestamps
    df = spark.createDataFrame([("1609459200123", "2021-01-01 00:00:00", 1609459200123)],
                               "a string, b string, c bigint")
    out = convert_timestamps(df, {"a": "epoch", "c": "date"}).first()
    assert out.a == 1609459200123 and str(out.c) == "2021-01-01"
    out = convert_timestamps(df, {"b": "epoch"}, fmt="yyyy-MM-dd HH:mm:ss", unit="s").first()
    assert out.b == 1609459200
    bad = spark.createDataFrame([("12x",)], "a string")
    assert convert_timestamps(bad, {"a": "timestamp"}).first().a is None


def test_archive_stores_equal_messages_once_per_file(spark, tmp_path):
    """Messages of 1 KB made up for the test, each published 100 times in a row."""
    value = F.concat(*[F.sha2(F.concat_ws("-", F.floor(F.col("id") / 100), F.lit(i)), 256) for i in range(16)])
    target = ArchivedTopic("T", str(tmp_path / "topic"))
    write_topic(spark.range(0, 300_000, 1, 1).select(value.alias("value")), target)
    assert sum(f.stat().st_size for f in (tmp_path / "topic").rglob("*.parquet")) < 7_000_000
    got = read_archived_topic(spark, target)
    assert got.groupBy("value").count().filter("count = 100").count() == 3000


def test_archived_messages_are_stored_as_differences(spark, tmp_path):
    topic = ArchivedTopic("MADE.UP", str(tmp_path / "topic"))
    messages = spark.range(0, 1000, 1, 1).select(F.concat(F.lit("a made-up message "), F.floor(F.col("id") / 3)).alias("value"))
    write_topic(messages, topic)
    assert sorted(bytes(r.value).decode() for r in read_archived_topic(spark, topic).collect()) == sorted(r.value for r in messages.collect())
    file, = (tmp_path / "topic" / "batch=0").glob("*.parquet")
    assert "DELTA_BYTE_ARRAY" in pq.ParquetFile(file).metadata.row_group(0).column(1).encodings
