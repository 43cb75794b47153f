"""Column expressions over the capture envelope.

Envelope values are text. Change numbers and epoch-millisecond times must be
compared as numbers ('9' > '10' as text), and a value that is null, empty or
not all digits reads as null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """The text itself when it is one or more ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c)


def as_long(c: Column | str) -> Column:
    """Digit text read as a bigint; null when not digits or out of range."""
    return digits_only(c).try_cast("bigint")


def as_number(c: Column | str) -> Column:
    """Digit text read as an exact whole number for ordering (decimal(38,0))."""
    return digits_only(c).try_cast("decimal(38,0)")


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch-millisecond digit text as a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(as_long(c))


def version_order(scn: str = "scn", op_ts: str = "op_ts") -> Column:
    """The order of change records of one key: numeric scn, then numeric op_ts."""
    return F.struct(as_number(scn).alias("scn_num"), as_long(op_ts).alias("op_ts_num"))


def exact_long_double_match(long_col: Column | str, double_col: Column | str) -> tuple[Column, Column]:
    """An equi-join key pair plus a residual test for exact long = double equality.

    Comparing a long with a double through a cast to double lets different
    ids above 2**53 match. The first pair hashes both sides as doubles so the
    join stays an equi-join; the residual keeps only pairs whose double is the
    same whole number as the long.
    """
    lc, dc = _col(long_col), _col(double_col)
    return (lc.cast("double") == dc), (dc.try_cast("bigint") == lc)


DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_date(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond bigint, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """The epoch-millisecond bigint truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(F.floor(ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS))
