"""Publish messages to a topic: a Kafka topic, or a topic archived as Parquet.

An archived topic has the columns a consumer sees (key, value, topic,
partition, offset, timestamp, timestampType) so it reads back through the
same path as a broker topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A broker topic; ``options`` carries ``kafka.bootstrap.servers`` and security settings."""

    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic kept as Parquet files under ``path``."""

    topic: str
    path: str


TopicTarget = KafkaTopic | ArchivedTopic

#: Parquet settings of an archive. Of each message and offset only the difference from the one before is stored, which takes
#: less time than to look up every message in a dictionary. Nobody looks messages up by the smallest and largest one.
ARCHIVE_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#value": False,
                   "parquet.enable.dictionary#offset": False, "parquet.column.statistics.enabled#value": False}


def as_topic_rows(df: DataFrame, topic: str, batch_id: int = 0) -> DataFrame:
    """Shape ``value`` (and an optional ``key``) as archived topic rows.

    Each Spark task is one topic partition. Offsets are unique per
    (partition, offset) and rise with the micro-batch: the batch id fills the
    high bits, the row's position in its task the low bits.
    """
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    offset = F.lit(int(batch_id) << 40) + (F.monotonically_increasing_id() % F.lit(1 << 33))
    return df.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_topic(df: DataFrame, target: TopicTarget, batch_id: int = 0) -> None:
    """Publish a batch of ``value`` (and optional ``key``) rows.

    An archived topic keeps each batch in its own folder, so publishing the
    same batch again (a replay after a failure) replaces it instead of
    duplicating it.
    """
    if isinstance(target, ArchivedTopic):
        (as_topic_rows(df, target.topic, batch_id).write.mode("overwrite").options(**ARCHIVE_OPTIONS)
            .parquet(f"{target.path}/batch={batch_id}"))
        return
    cols = [c for c in ("key", "value") if c in df.columns]
    (df.select(*cols).write.format("kafka").options(**target.options)
       .option("topic", target.topic).save())


def write_topic_stream(df: DataFrame, target: TopicTarget, checkpoint: str,
                       trigger: dict | None = None):
    """Start a stream that publishes ``value`` (and optional ``key``) rows.

    Kafka delivery is at least once. An archived topic is written per
    micro-batch under the batch id, which makes replays idempotent.
    """
    trigger = trigger or {"availableNow": True}
    if isinstance(target, ArchivedTopic):
        return (df.writeStream.outputMode("append")
                  .foreachBatch(lambda b, i: write_topic(b, target, i))
                  .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    cols = [c for c in ("key", "value") if c in df.columns]
    return (df.select(*cols).writeStream.format("kafka").options(**target.options)
              .option("topic", target.topic).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(**trigger).start())


def read_archived_topic(spark, target: ArchivedTopic, stream: bool = False) -> DataFrame:
    """The messages of an archived topic, in the broker's seven columns."""
    from feedwright.sources.catalog import TOPIC_MESSAGES_SCHEMA
    cols = TOPIC_MESSAGES_SCHEMA.fieldNames()
    if stream:
        return spark.readStream.schema(TOPIC_MESSAGES_SCHEMA).parquet(target.path).select(*cols)
    return spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(target.path).select(*cols)
