"""Convert time columns between epoch numbers, text, dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.envelope import digits_only

# Units of epoch numbers and their length in microseconds.
UNITS = {"s": 1_000_000, "ms": 1_000, "us": 1}


def _to_timestamp(c: Column, dtype: T.DataType, fmt: str | None, unit: str) -> Column:
    if isinstance(dtype, T.StringType):
        if fmt is None:
            return F.timestamp_micros(digits_only(c).try_cast("bigint") * F.lit(UNITS[unit]))
        return F.try_to_timestamp(c, F.lit(fmt))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.timestamp_micros(c.cast("bigint") * F.lit(UNITS[unit]))
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp")
    return c.cast("timestamp")


def convert_timestamps(df: DataFrame, targets: dict[str, str], fmt: str | None = None,
                       unit: str = "ms") -> DataFrame:
    """Convert each named column to ``timestamp``, ``date``, ``epoch`` or ``string``.

    Text is read with ``fmt`` when given, otherwise as epoch digits in
    ``unit``; text that does not parse gives null. ``epoch`` writes whole
    ``unit``s since 1970 (UTC); ``string`` writes ``fmt`` (ISO by default).
    """
    out = df
    for name, target in targets.items():
        ts = _to_timestamp(F.col(name), df.schema[name].dataType, fmt, unit)
        if target == "timestamp":
            value = ts
        elif target == "date":
            value = F.to_date(ts)
        elif target == "epoch":
            value = F.floor(F.unix_micros(ts) / F.lit(UNITS[unit])).cast("bigint")
        elif target == "string":
            value = F.date_format(ts, fmt or "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        else:
            raise ValueError(f"unknown target {target!r}")
        out = out.withColumn(name, value)
    return out
