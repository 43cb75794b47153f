"""Jobs over topic archives: frames, decoding, quarantine, schema usage,
duplicates, compaction, masking and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long
from feedwright.operators.current_state import latest_versions
from feedwright.operators.decode import (
    REJECT, decode_topic, frame_schema_id, magic_byte, rejected, unframe)
from feedwright.session import new_run_dir
from feedwright.sources.catalog import ENVELOPE, ORG_UNIT_TOPIC, PARTY_TOPIC
from feedwright.sources.feeds import Feeds

# Columns of the decoded party topic (newest schema version), in order.
PARTY_FIELDS = [
    "PARTY_ID", "PARTY_NUMBER", "PARTY_NAME", "PARTY_TYPE", "VALIDATED_FLAG", "CREATED_BY",
    "CREATION_DATE", "LAST_UPDATE_DATE", "STATUS", "COUNTRY", "CITY", "EMAIL_ADDRESS",
] + ENVELOPE

ORG_UNIT_FIELDS = [
    "ORGANIZATION_ID", "BUSINESS_GROUP_ID", "LOCATION_ID", "DATE_FROM", "NAME", "DATE_TO",
    "TYPE", "INTERNAL_EXTERNAL_FLAG",
] + ENVELOPE


def unframe_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message split into magic byte, schema id and Avro payload; nothing checked."""
    return (unframe(Feeds(spark, base).messages)
            .select("topic", "partition", "offset", "magic", "schema_id", "payload"))


def decode_org_unit_topic(spark: SparkSession, base: str) -> DataFrame:
    """The organisation-unit topic as typed rows; any undecodable value fails the job."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, ORG_UNIT_TOPIC, on_error="fail")
    return d.select("partition", "offset", *ORG_UNIT_FIELDS)


def decode_party_topic(spark: SparkSession, base: str) -> DataFrame:
    """The party topic decoded with each frame's own schema; damaged values skipped."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, PARTY_TOPIC, on_error="drop")
    return d.select("partition", "offset", "schema_id", *PARTY_FIELDS)


def decode_parties_pinned_version(spark: SparkSession, base: str, version: int = 1) -> DataFrame:
    """The party topic decoded only with one pinned schema version, as exported once."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, PARTY_TOPIC, version=version, on_error="drop")
    fields = [c for c in PARTY_FIELDS if c in d.columns]
    return d.select("partition", "offset", *fields)


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null value of any topic that cannot be decoded, with the first reason."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, None, on_error="keep", fields=[],
                     passthrough=("topic", "partition", "offset", "value"))
    return rejected(d).select("topic", "partition", "offset", F.col(REJECT).alias("reason"), "value")


def resync_damaged_keys(spark: SparkSession, base: str) -> DataFrame:
    """Message keys of all topics whose newest state arrived damaged, so that their rows can be captured again.

    A later valid value or tombstone heals a key. Copies of an earlier value of
    the key count for nothing.
    """
    feeds, path = Feeds(spark, base), f"{new_run_dir(spark, 'message-states')}/states"
    place = F.struct("partition", "offset", "timestamp")
    values = decode_topic(feeds.messages.filter("key IS NOT NULL"), feeds.registry, None, on_error="keep", fields=[],
                          passthrough=("topic", "partition", "offset", "timestamp", "key", "value"))
    first = values.groupBy("topic", "key", F.sha2("value", 256).alias("digest")).agg(
        F.min(place).alias("at"), F.max(F.col(REJECT).isNotNull()).alias("damaged"))
    gone = feeds.messages.filter("key IS NOT NULL AND value IS NULL").select("topic", "key", place.alias("at"), F.lit(False).alias("damaged"))
    first.drop("digest").unionByName(gone).write.parquet(path)
    states = spark.read.parquet(path)
    healed = states.filter("NOT damaged").groupBy("topic", "key").agg(F.max("at").alias("healed"))
    return (states.filter("damaged").join(healed, ["topic", "key"], "left").filter("healed IS NULL OR at > healed")
                  .groupBy("topic", "key").agg(F.count("*").alias("damaged"), F.min("at").alias("at"))
                  .select("topic", "key", "damaged", "at.partition", "at.offset", "at.timestamp"))


def table_topics_by_prefix(spark: SparkSession, base: str, prefix: str = "OPSDB.") -> DataFrame:
    """All table topics under a database prefix, each decoded with its own schemas."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, None, prefix=prefix, on_error="drop",
                     fields=["op_type", "scn", "op_ts"], first_field="source_key",
                     passthrough=("topic", "partition", "offset"))
    return d.select("topic", "partition", "offset", F.col("source_key").try_cast("bigint"),
                    "op_type", "scn", as_long("op_ts").alias("op_ts"))


def schema_version_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and writer schema: registry version, valid messages, first and last seen."""
    feeds = Feeds(spark, base)
    d = decode_topic(feeds.messages, feeds.registry, None, on_error="drop", fields=[],
                     passthrough=("topic", "timestamp"))
    versions = (feeds.registry.filter(F.col("subject").endswith("-value"))
                .select(F.expr("substr(subject, 1, length(subject) - 6)").alias("topic"),
                        F.col("schema_id"), F.col("version")).dropDuplicates(["topic", "schema_id"]))
    usage = d.groupBy("topic", "schema_id").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return (usage.join(versions, ["topic", "schema_id"], "left")
                 .select("topic", "schema_id", "version", "messages", "first_seen", "last_seen"))


def resent_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once: same topic, key and value at several offsets."""
    m = Feeds(spark, base).messages.filter(F.col("value").isNotNull())
    key = F.coalesce(F.col("key"), F.lit(b"")).alias("_k")
    groups = (m.groupBy("topic", F.col("key").isNull().alias("_null_key"), key, "value")
               .agg(F.count("*").alias("copies"),
                    F.min(F.struct("partition", "offset")).alias("_first"),
                    F.max("offset").alias("last_offset")))
    return (groups.filter(F.col("copies") >= 2)
                  .select("topic", F.col("_first.partition").alias("partition"),
                          F.col("_first.offset").alias("offset"), "copies", "last_offset"))


def compact_party_topic(spark: SparkSession, base: str, key_schema_id: int = 40) -> DataFrame:
    """The party topic compacted: latest message per key, keys ending in a tombstone removed."""
    feeds = Feeds(spark, base)
    m = feeds.messages.filter((F.col("topic") == PARTY_TOPIC) & F.col("key").isNotNull())
    latest = (m.groupBy("key")
               .agg(F.max(F.struct("partition", "offset", "value")).alias("_w"))
               .filter(F.col("_w.value").isNotNull())
               .select("key", F.col("_w.partition").alias("partition"),
                       F.col("_w.offset").alias("offset"), F.col("_w.value").alias("value")))
    return latest.select("key", framed_long_key(F.col("key"), key_schema_id).alias("PARTY_ID"),
                         "partition", "offset", "value")


def framed_long_key(key: Column, schema_id: int) -> Column:
    """Decode a framed key holding one Avro long: zero byte, ``schema_id``, zig-zag varint.

    Runs on the JVM with built-in functions: the varint must fill the rest of
    the frame (every byte but the last has its high bit set, at most ten
    bytes); its 7-bit groups are folded little-endian into an exact decimal
    and un-zig-zagged. Any other frame gives null.
    """
    payload = F.substr(key, F.lit(6))
    n = F.length(payload)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    octets = F.transform(positions,
                         lambda i: F.conv(F.hex(F.substr(payload, i, F.lit(1))), 16, 10).cast("int"))
    valid = ((F.length(key) >= 6) & (n <= 10) & (magic_byte(key) == 0)
             & (frame_schema_id(key) == schema_id)
             & F.forall(F.slice(octets, 1, F.greatest(n - 1, F.lit(0))), lambda b: b >= 128)
             & (F.element_at(octets, -1) < 128))
    zigzag = F.aggregate(F.reverse(octets), F.lit(0).cast("decimal(38,0)"),
                         lambda acc, b: (acc * 128 + (b % 128)).cast("decimal(38,0)"))
    value = F.when(zigzag % 2 == 0, zigzag / 2).otherwise(-(zigzag + 1) / 2)
    return F.when(valid, value.try_cast("bigint"))


def mask_email(c: Column) -> Column:
    """Pseudonymise an address: SHA-256 hex of its trimmed, lower-cased text; null stays null."""
    return F.sha2(F.lower(F.trim(c)), 256)


def masked_party_feed(spark: SparkSession, base: str) -> DataFrame:
    """The decoded party feed with e-mail addresses pseudonymised before any sink."""
    d = decode_party_topic(spark, base)
    return d.select("partition", "offset", "PARTY_ID", "PARTY_NAME", "PARTY_TYPE", "STATUS",
                    mask_email(F.col("EMAIL_ADDRESS")).alias("EMAIL_ADDRESS"), "op_type", "scn")


def current_parties(spark: SparkSession, base: str) -> DataFrame:
    """Newest decodable version of every party; deleted parties removed."""
    parties = decode_party_topic(spark, base).drop("partition", "offset", "schema_id")
    fields = [c for c in PARTY_FIELDS if c not in ENVELOPE]
    return latest_versions(parties, ("PARTY_ID",), columns=fields).select(*fields, "scn", "op_ts")
