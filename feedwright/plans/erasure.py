"""Remove the personal data of deleted parties from the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long, as_number
from feedwright.operators.decode import REJECT, decode_topic
from feedwright.plans.topics import framed_long_key
from feedwright.session import new_run_dir
from feedwright.sources.catalog import PARTY_TOPIC, TOPIC_MESSAGES_SCHEMA
from feedwright.sources.feeds import Feeds


def without_deleted_parties(feeds: Feeds, key_schema_id: int = 40) -> DataFrame:
    """All archived messages but those that hold values of deleted parties.

    A message belongs to the party named in its value or, where that is null or
    damaged, in its key. A party is deleted if its newest valid value is a
    delete, or its last message a tombstone. Tombstones stay, and so do
    messages of other topics and of no known party.
    """
    columns = TOPIC_MESSAGES_SCHEMA.fieldNames()
    of_key = framed_long_key(F.col("key"), key_schema_id)
    values = (decode_topic(feeds.messages, feeds.registry, PARTY_TOPIC, on_error="keep",
                           fields=["PARTY_ID", "op_type", "scn", "op_ts"], passthrough=tuple(columns))
              .withColumn("_party", F.when(F.col(REJECT).isNull(), F.col("PARTY_ID")).otherwise(of_key)))
    in_topic = F.col("topic") == PARTY_TOPIC
    tombstones = feeds.messages.filter(in_topic & F.col("value").isNull())

    place = F.struct("partition", "offset", F.col("value").isNull().alias("gone"))
    version = F.struct(as_number("scn").alias("scn"), as_long("op_ts").alias("op_ts"), "op_type")
    newest = values.groupBy("_party").agg(
        F.max(F.when(F.col(REJECT).isNull(), version)).alias("newest"), F.max(place).alias("last"))
    ends = tombstones.groupBy(of_key.alias("_party")).agg(F.max(place).alias("end"))
    deleted = (newest.join(ends, "_party", "left")
                     .filter((F.col("newest.op_type") == "D") | (F.col("end") > F.col("last")))
                     .select("_party"))

    kept = values.join(deleted, "_party", "left_anti").select(*columns)
    others = feeds.messages.filter(~in_topic | F.col("value").isNull()).select(*columns)
    return kept.unionByName(others)


def erase_deleted_parties(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the cleaned archive to ``path``, a new folder, and return its messages."""
    path = path or f"{new_run_dir(spark, 'cleaned-archive')}/topic_messages.parquet"
    without_deleted_parties(Feeds(spark, base)).write.parquet(path)
    return spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(path)
