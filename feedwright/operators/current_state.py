"""Reduce a change feed to its current state, or to its state at an instant.

A key's records are ordered by numeric scn, then numeric op_ts. The winner is
found with one grouped ``max`` over a struct of (scn, op_ts, whole record):
Spark computes it as a partial aggregate before the shuffle, so a key with
millions of versions is collapsed on the map side instead of landing whole in
one task, and exact replays cannot change the outcome. Ties on scn and op_ts
fall to the greatest whole record, which keeps results repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long, as_number

_WINNER = "_winner"


def _version_struct(df: DataFrame) -> Column:
    return F.struct(as_number("scn").alias("scn_num"),
                    as_long("op_ts").alias("op_ts_num"),
                    F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"))


def _narrow(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    """Keep the keys, the asked columns and the envelope fields that order versions,
    in the feed's own column order, so the scan reads nothing else."""
    if columns is None:
        return df
    wanted = set(keys) | set(columns) | {"scn", "op_ts", "op_type"}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def latest_versions(df: DataFrame, keys: Sequence[str], keep_deletes: bool = False,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: its newest record.

    Keys whose newest record is a delete are dropped unless ``keep_deletes``.
    An update that follows a delete revives the key when it wins.

    ``columns`` names the columns the caller needs; only those (plus the key
    and the ordering envelope) are read and returned, and versions tied on
    scn and op_ts fall to the greatest of them in the feed's column order.
    Without it the whole record is kept and breaks ties.
    """
    df = _narrow(df, keys, columns)
    keyed = df.filter(F.lit(True) if not keys else
                      F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    winners = (keyed.groupBy(*[F.col(f"`{k}`") for k in keys])
                    .agg(F.max(_version_struct(df)).alias(_WINNER))
                    .select(f"{_WINNER}.record.*"))
    if not keep_deletes:
        winners = winners.filter(F.col("op_type").isNull() | (F.col("op_type") != "D"))
    return winners


def state_as_of(df: DataFrame, keys: Sequence[str], as_of_ms: int,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Current state computed only from records whose op_ts lies before ``as_of_ms``."""
    return latest_versions(df.filter(as_long("op_ts") < F.lit(as_of_ms)), keys, columns=columns)


#: Tasks that compare the records of one input split: whole records take many times the memory of their file.
TASKS_PER_SPLIT = 16


def distinct_records(df: DataFrame) -> DataFrame:
    """Exact replays removed: records equal in every column, nulls included, count once.

    Equal records are brought together before they are compared, in a number of
    tasks that grows with the input, so that the memory of one task doesn't.
    ``df`` should be a feed as it is read, whose splits are known without running a job.
    """
    tasks = TASKS_PER_SPLIT * max(1, df.rdd.getNumPartitions())
    return df.repartition(tasks, *[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()


def with_version_order(df: DataFrame) -> DataFrame:
    """Add numeric ``scn_num`` and ``op_ts_num`` for ordering a key's records."""
    return (df.withColumn("scn_num", as_number("scn"))
              .withColumn("op_ts_num", as_long("op_ts")))
