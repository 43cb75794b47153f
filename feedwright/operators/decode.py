"""Framed Avro messages: split the frame, decode the record, set rejects aside.

A message value is framed as one zero magic byte, a 4-byte big-endian schema
id and one Avro binary record written with that schema. The frame checks run
as Spark expressions. Records are read by Spark's ``from_avro``, or where the
spark-avro module is missing by an Arrow-batched Python function, to which only
the payloads go. Both work inside streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.pandas.types import to_arrow_type

from feedwright.functions import avro
from feedwright.session import ship_package

# Reasons a non-null message value cannot be decoded, in the order they are tested.
SHORT_HEADER = "short_header"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_PAYLOAD = "bad_payload"

REJECT = "reject_reason"


def magic_byte(value: Column) -> Column:
    return F.when(F.length(value) >= 1,
                  F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(value: Column) -> Column:
    return F.when(F.length(value) >= 5,
                  F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))


def frame_payload(value: Column) -> Column:
    return F.when(F.length(value) >= 5, F.substr(value, F.lit(6)))


def unframe(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``magic``, ``schema_id`` and ``payload`` for the framed ``column``.

    A null value gives nulls; a value shorter than five bytes gives only the
    magic byte (null if empty). Nothing is checked here, so damaged values
    pass through.
    """
    v = F.col(column)
    return (df.withColumn("magic", magic_byte(v))
              .withColumn("schema_id", frame_schema_id(v))
              .withColumn("payload", frame_payload(v)))


def frame(schema_id: int, payload: Column) -> Column:
    """Frame an Avro payload: zero byte, big-endian schema id, payload."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    return F.concat(F.lit(header), payload)


@dataclass(frozen=True)
class WriterSchema:
    topic: str
    schema_id: int
    version: int
    fields: tuple[avro.FieldCodec, ...]
    text: str = ""

    @property
    def frame(self) -> str:
        """What tells its messages apart: topic and schema id."""
        return f"{self.topic}\u0000{self.schema_id}"


def writer_schemas(registry: DataFrame, topics: str | tuple[str, ...] | None = None,
                   prefix: str | None = None) -> list[WriterSchema]:
    """Registered value schemas of the chosen topics, oldest version first.

    ``topics`` names one topic or several; ``None`` takes every topic, or the
    topics whose names start with ``prefix``. The registry is a small metadata
    table; the rows of the chosen topics are read on the driver, because the
    decoder needs them in every task. A text that is no usable schema is left
    out, so it counts as not registered and only its own messages are refused.
    """
    value_subjects = registry.filter(F.col("subject").endswith("-value"))
    topic_col = F.expr("substr(subject, 1, length(subject) - 6)")
    rows_df = value_subjects.select(topic_col.alias("topic"), "schema_id", "version", "schema_json")
    if isinstance(topics, str):
        rows_df = rows_df.filter(F.col("topic") == topics)
    elif topics is not None:
        rows_df = rows_df.filter(F.col("topic").isin(list(topics)))
    if prefix is not None:
        rows_df = rows_df.filter(F.col("topic").startswith(prefix))
    rows = rows_df.dropDuplicates(["topic", "schema_id", "version"]).collect()
    rows = sorted(rows, key=lambda r: (r["topic"], r["version"], r["schema_id"]))
    out = []
    for r in rows:
        try:
            fields = avro.parse_record_schema(r["schema_json"])
        except avro.AvroError:
            continue
        out.append(WriterSchema(r["topic"], int(r["schema_id"]), int(r["version"]), fields, r["schema_json"]))
    return out


#: Numbers that a later schema version may widen, from narrow to wide.
_WIDENING = ["int", "long", "float", "double"]


def _common(a: avro.FieldCodec, b: avro.FieldCodec) -> avro.FieldCodec:
    """A field that holds the values of both: the wider number, else text."""
    if a.logical is None and b.logical is None and {a.kind, b.kind} <= set(_WIDENING):
        return max(a, b, key=lambda f: _WIDENING.index(f.kind))
    return avro.FieldCodec(a.name, "string", None, a.null_branch)


def unified_fields(schemas: list[WriterSchema], names: Sequence[str] | None = None) -> list[avro.FieldCodec]:
    """Fields of all versions matched by name: the newest version's order, then
    fields that only older versions carry. ``names`` limits them to those needed.

    A field whose type changed between versions takes the wider number type, or
    becomes text if the types have nothing in common.
    """
    seen: dict[str, avro.FieldCodec] = {}
    for ws in sorted(schemas, key=lambda s: -s.version):
        for f in ws.fields:
            if names is not None and f.name not in names:
                continue
            prior = seen.get(f.name)
            if prior is None:
                seen[f.name] = f
            elif prior.spark_type != f.spark_type:
                seen[f.name] = _common(prior, f)
    return list(seen.values())


def has_avro_functions(spark: SparkSession) -> bool:
    """Whether the session has Spark's own Avro functions, which the spark-avro module brings."""
    try:
        spark.range(0).select(from_avro(F.lit(b""), '"int"')).schema
        return True
    except PySparkException:
        return False


@dataclass(frozen=True)
class Slot:
    """A field name with one of the types that it has in the chosen schemas."""

    name: str
    spark_type: T.DataType

    def position(self, schema: WriterSchema) -> int | None:
        return next((i for i, f in enumerate(schema.fields) if (f.name, f.spark_type) == (self.name, self.spark_type)), None)


def _struct_of(slots: list[Slot]) -> T.StructType:
    """``read`` is true for every complete record; ``s0``, ``s1``, ... are its slots."""
    return T.StructType([T.StructField("read", T.BooleanType())] + [T.StructField(f"s{i}", s.spark_type) for i, s in enumerate(slots)])


def read_by_spark(schemas: list[WriterSchema], slots: list[Slot], frame: Column, payload: Column) -> Column:
    """The slots of each payload, read by ``from_avro`` with the schema of its frame.

    ``from_avro`` gives nulls for a broken record and overlooks bytes after a
    complete one, so a record counts if it gives the same bytes again.
    """
    out = F.lit(None).cast(_struct_of(slots))
    for schema in schemas:
        record = from_avro(payload, schema.text, {"mode": "PERMISSIVE"})
        filled = F.lit(True)
        for f in schema.fields:
            if f.null_branch is None:
                filled &= record[f.name].isNotNull()
        at = [s.position(schema) for s in slots]
        fields = [(F.lit(None) if i is None else record[schema.fields[i].name]).cast(s.spark_type) for s, i in zip(slots, at)]
        value = F.struct(F.lit(True).alias("read"), *[c.alias(f"s{i}") for i, c in enumerate(fields)])
        whole = F.when(filled, to_avro(record, schema.text) == payload)
        out = F.when((frame == schema.frame) & whole, value).otherwise(out)
    return out


def read_by_python(schemas: list[WriterSchema], slots: list[Slot], frame: Column, payload: Column) -> Column:
    """The same from an Arrow-batched Python function."""
    codecs = {s.frame: (s.fields, [slot.position(s) for slot in slots]) for s in schemas}
    types = [to_arrow_type(s.spark_type) for s in slots]

    @F.arrow_udf(_struct_of(slots))
    def read(frames: pa.Array, payloads: pa.Array) -> pa.Array:
        columns, whole = [[] for _ in slots], []
        for key, data in zip(frames.to_pylist(), payloads.to_pylist()):
            values = None
            if data is not None and key in codecs:
                fields, positions = codecs[key]
                try:
                    record = avro.decode_record(fields, data)
                    values = [None if i is None else record[i] if record[i] is None or fields[i].logical != "timestamp-millis"
                              else record[i] * 1000 for i in positions]
                except avro.AvroError:
                    pass
            whole.append(None if values is None else True)
            for column, value in zip(columns, values or [None] * len(columns)):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(whole, pa.bool_())] + [pa.array(c, t) for c, t in zip(columns, types)],
                                          ["read"] + [f"s{i}" for i in range(len(slots))])

    # Not deterministic, so Spark doesn't read records once more for a filter.
    return read.asNondeterministic()(frame, payload)


def decode_topic(messages: DataFrame, registry: DataFrame,
                 topic: str | tuple[str, ...] | None, *, prefix: str | None = None,
                 version: int | None = None, on_error: str = "keep",
                 fields: list[str] | None = None, first_field: str | None = None,
                 passthrough: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")
                 ) -> DataFrame:
    """Decode topic values with the writer schema each frame names.

    ``topic`` picks one topic or several; ``None`` takes every topic, or those
    starting with ``prefix``. ``version`` pins one registered version: values
    framed with any other id are then undecodable. Fields of several versions
    are matched by name, so a field missing from a record's own version is
    null; ``fields`` keeps only the named ones and ``first_field`` adds each
    record's first field under that name, as text if its type differs between topics.

    ``on_error``: ``"fail"`` raises on the first undecodable value;
    ``"drop"`` returns only decoded rows; ``"keep"`` returns every non-null
    value with a ``reject_reason`` column (null for decoded rows), so one pass
    can feed both the decoded table and a quarantine. Tombstones (null values)
    never give a row.
    """
    if on_error not in ("fail", "drop", "keep"):
        raise ValueError("on_error must be 'fail', 'drop' or 'keep'")
    schemas = writer_schemas(registry, topic, prefix)
    if version is not None:
        schemas = [s for s in schemas if s.version == version]
        if not schemas:
            raise ValueError(f"no registered version {version} for {topic}")
    out_fields = unified_fields(schemas, fields)
    if fields is not None:
        # A requested field that no chosen schema carries comes out as a null string.
        by_name = {f.name: f for f in out_fields}
        out_fields = [by_name.get(n, avro.FieldCodec(n, "string", None, 0)) for n in fields]
    firsts = [s.fields[0] for s in schemas if s.fields] if first_field is not None else []
    names = {f.name for f in out_fields}
    slots = list(dict.fromkeys([Slot(f.name, f.spark_type) for f in firsts]
                               + [Slot(f.name, f.spark_type) for s in schemas for f in s.fields if f.name in names]))
    known = list(dict.fromkeys(s.frame for s in schemas))

    v = F.col("value")
    sid = frame_schema_id(v)
    frame_key = F.concat(F.col("topic"), F.lit("\u0000"), sid.cast("string"))
    reason = (F.when(F.length(v) < 5, F.lit(SHORT_HEADER))
               .when(magic_byte(v) != 0, F.lit(BAD_MAGIC))
               .when(~frame_key.isin(known) if known else F.lit(True), F.lit(UNKNOWN_SCHEMA)))
    if on_error == "fail":
        reason = F.when(reason.isNotNull(),
                        F.raise_error(F.concat(F.lit("undecodable message: "), reason))
                        ).cast("string")
    selected = messages.filter(v.isNotNull())
    if isinstance(topic, str):
        selected = selected.filter(F.col("topic") == topic)
    elif topic is not None:
        selected = selected.filter(F.col("topic").isin(list(topic)))
    if prefix is not None:
        selected = selected.filter(F.col("topic").startswith(prefix))
    keep = list(dict.fromkeys(["topic", *passthrough]))
    spark = messages.sparkSession
    if has_avro_functions(spark):
        read = read_by_spark
    else:
        ship_package(spark)
        read = read_by_python
    record = read(schemas, slots, F.col("_frame"), F.when(F.col(REJECT).isNull(), F.col("_payload")))
    staged = (selected.select(*keep, sid.cast("int").alias("schema_id"), frame_key.alias("_frame"),
                              frame_payload(v).alias("_payload"), reason.alias(REJECT))
                      .withColumn("_record", record))

    def of(slot: Slot) -> Column:
        return F.col(f"_record.s{slots.index(slot)}")

    def merged(f: avro.FieldCodec) -> Column:
        return F.coalesce(F.lit(None), *[of(s).cast(f.spark_type) for s in slots if s.name == f.name]).cast(f.spark_type)

    columns = [merged(f).alias(f.name) for f in out_fields]
    if first_field is not None:
        kinds = {f.spark_type for f in firsts}
        kind = kinds.pop() if len(kinds) == 1 else T.StringType() if kinds else T.LongType()
        first = F.lit(None).cast(kind)
        for s in schemas:
            if s.fields:
                first = F.when(F.col("_frame") == s.frame, of(Slot(s.fields[0].name, s.fields[0].spark_type)).cast(kind)).otherwise(first)
        columns.insert(0, first.alias(first_field))
    bad = F.lit(BAD_PAYLOAD)
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("undecodable message in "), F.col("topic"))).cast("string")
    decoded = staged.select(*keep, "schema_id", *columns,
                            F.coalesce(REJECT, F.when(F.col("_record.read").isNull(), bad)).alias(REJECT))
    if on_error != "keep":
        decoded = decoded.filter(F.col(REJECT).isNull()).drop(REJECT)
    return decoded


def accepted(decoded: DataFrame) -> DataFrame:
    """The decoded rows of a ``decode_topic(..., on_error="keep")`` result."""
    return decoded.filter(F.col(REJECT).isNull()).drop(REJECT)


def rejected(decoded: DataFrame) -> DataFrame:
    """The rejected rows of a ``decode_topic(..., on_error="keep")`` result."""
    return decoded.filter(F.col(REJECT).isNotNull())
