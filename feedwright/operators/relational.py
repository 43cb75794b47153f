"""Projection, predicates and the inner equi-joins of the sales view.

Joins have bag semantics: null keys never match, unmatched rows vanish and
duplicate keys multiply. They work on batch and streaming inputs alike.
Spark chooses the physical join: a broadcast hash join only for a side it has
measured below ``spark.sql.autoBroadcastJoinThreshold``, otherwise a
sort-merge join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shape(df: DataFrame, columns: Sequence[str] | str, where: Iterable[Column] = ()) -> DataFrame:
    """Filter by all of ``where`` (a null result drops the row), then project.

    Filtering first lets predicates on columns that are not kept reach the
    scan, and keeps join inputs narrow.
    """
    for predicate in where:
        df = df.filter(predicate)
    if columns == "*":
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])


def _is_long(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.LongType, T.IntegerType))


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def exact_key_match(left: DataFrame, lkey: str, right: DataFrame, rkey: str) -> Column:
    """Equality of two key columns by exact value, across long and double.

    Mixed long/double keys compare as doubles for hashing and then re-check the
    whole number, so different ids above 2**53 do not match.
    """
    lc, rc = left[lkey], right[rkey]
    if _is_long(left, lkey) and _is_double(right, rkey):
        return (lc.cast("double") == rc) & (rc.try_cast("bigint") == lc)
    if _is_double(left, lkey) and _is_long(right, rkey):
        return (lc == rc.cast("double")) & (lc.try_cast("bigint") == rc)
    return lc == rc


SALT = "_salt"


def _salted(left: DataFrame, right: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Give each row of ``left`` one of ``salts`` numbers by its content, and repeat ``right`` for each number."""
    number = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(salts)).cast("int")
    return left.withColumn(SALT, number), right.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def join_using(left: DataFrame, right: DataFrame, key: str, salts: int = 1) -> DataFrame:
    """Inner join on a same-named key; the key appears once, first.

    With ``salts`` the rows of one key are spread over as many tasks, and
    ``right``, which should be the small side, is repeated for each. Streams
    need this, as adaptive execution doesn't split their skewed partitions.
    """
    if salts > 1:
        left, right = _salted(left, right, salts)
        return left.join(right, on=[key, SALT], how="inner").drop(SALT)
    return left.join(right, on=[key], how="inner")


def join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            round_keys: bool = False, salts: int = 1) -> DataFrame:
    """Inner join on differently named keys; both key columns are kept.

    ``salts`` spreads the rows of one key as in ``join_using``.

    With ``round_keys`` both sides are rounded to whole numbers first (halves
    away from zero), so ids that picked up noise in conversion still match.
    """
    if salts > 1:
        left, right = _salted(left, right, salts)
    if round_keys:
        lc, rc = left[left_key], right[right_key]
        if _is_double(left, left_key) and _is_long(right, right_key):
            cond = F.round(lc, 0).try_cast("bigint") == rc
        elif _is_long(left, left_key) and _is_double(right, right_key):
            cond = lc == F.round(rc, 0).try_cast("bigint")
        else:
            cond = F.round(lc, 0) == F.round(rc, 0)
    else:
        cond = exact_key_match(left, left_key, right, right_key)
    if salts > 1:
        return left.join(right, on=cond & (left[SALT] == right[SALT]), how="inner").drop(SALT)
    return left.join(right, on=cond, how="inner")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order: a distributed top-k, not a collect.

    Order columns run ascending with nulls first, then every other column in
    output order, so the preview is repeatable.
    """
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_by + rest]).limit(n)
