"""Result tables: a Parquet table in a shared folder, or a database table over JDBC.

Connections come from the caller. Both kinds support replacing the content
(``overwrite``) and adding rows (``append``), from batch jobs or from every
micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as Parquet files under ``path``."""

    path: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached over JDBC.

    ``options`` carries the driver, user, password and any writer options
    (``truncate``, ``batchsize``, ``isolationLevel``). Reads may be split on
    ``partition_column`` between ``lower_bound`` and ``upper_bound``.
    """

    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


Target = ParquetTable | JdbcTable


def write_table(df: DataFrame, target: Target, mode: str = "append") -> None:
    """Write a batch DataFrame; ``mode`` is ``overwrite`` or ``append``."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if isinstance(target, ParquetTable):
        # Static, whatever the session's setting: an overwrite leaves no partition of the old content.
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        if target.partition_by:
            writer = writer.partitionBy(*target.partition_by)
        writer.parquet(target.path)
        return
    (df.write.format("jdbc").mode(mode)
       .option("url", target.url).option("dbtable", target.table)
       .options(**target.options).save())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch into a folder of its own, so that running it again after a crash replaces its rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def batch_writer(target: Target, mode: str = "append") -> Callable[[DataFrame, int], None]:
    """What delivers each micro-batch to a result table.

    ``append`` puts it into a folder of its own in a Parquet table, which a
    replay after a crash replaces, and adds it to a database table, at least
    once. ``overwrite`` leaves only the last micro-batch.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if mode == "append" and isinstance(target, ParquetTable):
        return lambda df, i: write_table(df, ParquetTable(f"{target.path}/batch={i}", target.partition_by), "overwrite")
    return lambda df, _: write_table(df, target, mode)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all micro-batches; none if there was no micro-batch yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.fieldNames()])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_jdbc(spark: SparkSession, target: JdbcTable) -> DataFrame:
    """Scan a database table with the schema the database reports.

    With a partition column and bounds the scan runs as that many parallel
    range queries instead of one.
    """
    reader = (spark.read.format("jdbc").option("url", target.url)
              .option("dbtable", target.table).options(**target.options))
    if target.partition_column:
        reader = (reader.option("partitionColumn", target.partition_column)
                        .option("lowerBound", target.lower_bound)
                        .option("upperBound", target.upper_bound)
                        .option("numPartitions", target.num_partitions or 8))
    return reader.load()


def read_table(spark: SparkSession, target: Target) -> DataFrame:
    """Read a result table back with its stored schema."""
    if isinstance(target, ParquetTable):
        return spark.read.parquet(target.path)
    return read_jdbc(spark, target)
