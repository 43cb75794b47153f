"""Replaced tables, changed schemas and time ranges, on rows made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from feedwright.sinks.tables import ParquetTable, read_table, write_table
from feedwright.sources.topics import in_tasks


def test_overwrite_leaves_no_old_partition(spark, tmp_path):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        target = ParquetTable(str(tmp_path / "t"), partition_by=("k",))
        write_table(spark.range(4).select("id", (F.col("id") % 3).alias("k")), target, "overwrite")
        write_table(spark.range(1).select("id", F.lit(7).alias("k")), target, "overwrite")
        assert [tuple(r) for r in read_table(spark, target).collect()] == [(0, 7)]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_reading_never_gets_fewer_tasks(spark):
    assert in_tasks(spark.range(100, numPartitions=50), 20).rdd.getNumPartitions() == 50
    assert in_tasks(spark.range(100, numPartitions=2), 20).rdd.getNumPartitions() == 20
