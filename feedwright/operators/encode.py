"""Encode rows as framed Avro keys and values, and register their schemas.

Schemas are derived from the DataFrame: a column is a null-first union unless
it is listed as required. Records are written by Spark's ``to_avro``, or where
the spark-avro module is missing by an Arrow-batched Python function. Both work
on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.avro.functions import to_avro

from feedwright.functions import avro
from feedwright.operators.decode import frame, has_avro_functions
from feedwright.session import ship_package
from feedwright.sources.catalog import SCHEMA_REGISTRY_SCHEMA

RECORD_NAME = "ChangeRecord"
RECORD_NAMESPACE = "feedwright.capture"


def record_schema(df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()) -> str:
    """Avro schema text for ``columns`` of ``df``; columns not ``required`` are nullable."""
    fields = [(c, avro.avro_type_for(df.schema[c].dataType, c not in required, c)) for c in columns]
    return avro.record_schema_json(RECORD_NAME, fields, RECORD_NAMESPACE)


def written_by_python(schema: str, columns: Sequence[str]) -> Column:
    """Avro records of the columns, in the schema's field order."""
    fields = avro.parse_record_schema(schema)

    @F.arrow_udf(T.BinaryType())
    def write(*arrays: pa.Array) -> pa.Array:
        plain = {pa.date32(): pa.int32(), pa.timestamp("us", tz="UTC"): pa.int64()}
        values = [(a.cast(plain[a.type]) if a.type in plain else a).to_pylist() for a in arrays]
        return pa.array([avro.encode_record(fields, row) for row in zip(*values)], pa.binary())

    return write(*[F.col(f"`{c}`") for c in columns])


def written_by_spark(schema: str, columns: Sequence[str]) -> Column:
    """The same from ``to_avro``. A column that the schema requires must not be null."""
    names = [f.name for f in avro.parse_record_schema(schema)]
    return to_avro(F.struct(*[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)]), schema)


def encode_topic(df: DataFrame, value_columns: Sequence[str], value_schema: str, value_id: int,
                 key_columns: Sequence[str] | None = None, key_schema: str | None = None,
                 key_id: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Framed ``value`` (and ``key``) binaries for every row, plus the ``keep`` columns."""
    written = written_by_spark if has_avro_functions(df.sparkSession) else written_by_python
    ship_package(df.sparkSession)
    parts = [frame(value_id, written(value_schema, value_columns)).alias("value")]
    if key_columns:
        parts.insert(0, frame(key_id, written(key_schema, key_columns)).alias("key"))
    return df.select(*[F.col(f"`{c}`") for c in keep], *parts)


def registry_rows(spark: SparkSession, entries: Sequence[tuple[str, int, int, str]]) -> DataFrame:
    """Registry rows (subject, version, schema_id, schema_json) to append to a registry table."""
    return spark.createDataFrame(list(entries), SCHEMA_REGISTRY_SCHEMA)
