"""Topic sources: a Kafka broker or a topic archive, with the same columns.

Both give key, value, topic, partition, offset, timestamp and timestampType,
so decoding and everything after it is the same for either transport.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.decode import decode_topic, writer_schemas
from feedwright.sources.catalog import TOPIC_MESSAGES_SCHEMA
from feedwright.sources.feeds import stream_glob


@dataclass(frozen=True)
class KafkaSource:
    """A broker; ``options`` carries ``kafka.bootstrap.servers`` and security settings."""

    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ArchiveSource:
    """Topics archived as Parquet under ``path`` (a file or a folder of files)."""

    path: str


def read_topic(spark: SparkSession, source: KafkaSource | ArchiveSource, topic: str | None = None,
               starting: str = "earliest", min_partitions: int | None = None,
               stream: bool = True, max_per_trigger: int | None = None,
               pattern: str | None = None) -> DataFrame:
    """Read one topic (or all, or those matching ``pattern``) from the earliest offset.

    ``min_partitions`` asks for at least that many read tasks: Kafka splits
    offset ranges itself; an archive is spread round-robin after the scan.
    """
    if isinstance(source, KafkaSource):
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").options(**source.options)
        if pattern:
            reader = reader.option("subscribePattern", pattern)
        else:
            reader = reader.option("subscribe", topic)
        reader = reader.option("startingOffsets", starting)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_per_trigger and stream:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    if stream:
        reader = spark.readStream.schema(TOPIC_MESSAGES_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        df = reader.parquet(stream_glob(source.path))
        planned = spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(source.path).rdd.getNumPartitions() if min_partitions else 0
    else:
        planned = 0
        df = spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(source.path)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    elif pattern is not None:
        df = df.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    return in_tasks(df, min_partitions, planned)


def in_tasks(df: DataFrame, least: int | None, planned: int = 0) -> DataFrame:
    """Read in at least ``least`` tasks, never in fewer than the source or the cluster allows.

    Rows are exchanged only if the files give too few tasks. For a stream the
    caller says how many are ``planned`` for the files that exist; fewer are
    spread over the cluster's cores, if these are more than ``least``.
    """
    if not least or planned >= least:
        return df
    if df.isStreaming:
        return df.repartition(max(least, df.sparkSession.sparkContext.defaultParallelism))
    return df if df.rdd.getNumPartitions() >= least else df.repartition(least)


def read_tables(messages: DataFrame, registry: DataFrame, prefix: str,
                on_error: str = "drop") -> dict[str, DataFrame]:
    """Every table topic under ``prefix``, each decoded with its own registered schemas.

    Returns one typed DataFrame per topic (the registry names the topics), so
    each table keeps its own columns.
    """
    topics = sorted({s.topic for s in writer_schemas(registry, None, prefix)})
    return {t: decode_topic(messages, registry, t, on_error=on_error) for t in topics}
