"""Run streaming queries: micro-batch callbacks, sinks and checkpoints.

Every streaming sink takes a checkpoint folder; a restarted query resumes
from the offsets and state saved there. ``availableNow`` processes all input
that exists at start in one or more micro-batches and then stops, which is
how scheduled incremental jobs and tests drive a stream to the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwright.sinks.tables import JdbcTable, ParquetTable, Target, write_table

AVAILABLE_NOW = {"availableNow": True}


def run_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, output_mode: str = "append",
                name: str | None = None) -> StreamingQuery:
    """Call ``fn(batch_df, batch_id)`` on every micro-batch's new rows.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set, for example
    ``{"processingTime": "60 seconds"}``; the default processes what is
    available and stops.
    """
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(fn)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def write_stream(df: DataFrame, target: Target, checkpoint: str, mode: str = "append",
                 trigger: dict | None = None) -> StreamingQuery:
    """Deliver a stream to a result table.

    ``append`` into a Parquet table uses Spark's file sink, which commits each
    micro-batch exactly once through its own log. ``append`` into a database
    adds every micro-batch (at least once: a batch that is replayed after a
    crash is written again). ``overwrite`` replaces the whole table with each
    micro-batch's new rows, so only the last batch remains; an empty batch
    empties the table.
    """
    if mode == "overwrite":
        return run_batches(df, lambda b, _: write_table(b, target, "overwrite"), checkpoint, trigger)
    if mode != "append":
        raise ValueError("mode must be 'append' or 'overwrite'")
    if isinstance(target, ParquetTable):
        writer = (df.writeStream.format("parquet").option("path", target.path)
                    .option("checkpointLocation", checkpoint).outputMode("append")
                    .trigger(**(trigger or AVAILABLE_NOW)))
        if target.partition_by:
            writer = writer.partitionBy(*target.partition_by)
        return writer.start()
    assert isinstance(target, JdbcTable)
    return run_batches(df, lambda b, _: write_table(b, target, "append"), checkpoint, trigger)


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` to stop; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
