"""Read change feeds and topic archives, in batch or as streams.

Tables are stored under one base location as ``<base>/<name>.parquet``: a
single Parquet file or a folder of them. Every reader applies the declared
schema, so no schema is inferred and column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedwright.sources.catalog import (
    FEEDS, RETURN_REFERENCES, SCHEMA_REGISTRY, SCHEMA_REGISTRY_SCHEMA, TOPIC_MESSAGES, TOPIC_MESSAGES_SCHEMA)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source watches folders or globs and rejects a plain file
    path; wrapping the last character in a one-letter class turns a single
    file into a glob of itself. Folders stream as they are.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType,
               stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(base, name)
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_feed(spark: SparkSession, base: str, name: str, stream: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """One decoded change feed under its declared schema."""
    spec = FEEDS[name]
    return read_table(spark, base, name, spec.schema, stream, max_files_per_trigger)


def read_messages(spark: SparkSession, base: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic archive: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, base, TOPIC_MESSAGES, TOPIC_MESSAGES_SCHEMA, stream,
                      max_files_per_trigger)


def read_registry(spark: SparkSession, base: str) -> DataFrame:
    """The schema registry table: subject, version, schema_id, schema_json."""
    return read_table(spark, base, SCHEMA_REGISTRY, SCHEMA_REGISTRY_SCHEMA)


@dataclass
class Feeds:
    """All inputs of one job, read lazily from one base location."""

    spark: SparkSession
    base: str
    stream: bool = False
    max_files_per_trigger: int | None = None

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.base, name, self.stream, self.max_files_per_trigger)

    @property
    def order_lines(self) -> DataFrame:
        return self.feed("order_lines")

    @property
    def order_headers(self) -> DataFrame:
        return self.feed("order_headers")

    @property
    def accounts(self) -> DataFrame:
        return self.feed("accounts")

    @property
    def item_master(self) -> DataFrame:
        return self.feed("item_master")

    @property
    def order_types(self) -> DataFrame:
        return self.feed("order_types")

    @property
    def order_type_names(self) -> DataFrame:
        return self.feed("order_type_names")

    @property
    def return_references(self) -> DataFrame:
        return read_table(self.spark, self.base, RETURN_REFERENCES.name, RETURN_REFERENCES.schema, self.stream,
                          self.max_files_per_trigger)

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.base, self.stream, self.max_files_per_trigger)

    @property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.base)
