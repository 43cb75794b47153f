"""Every query that ships reference SQL returns exactly what DuckDB computes
from the same tables, as a bag of rows."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import pytest

from compare import assert_same_bag, spark_to_pandas

PACKAGE = Path(__file__).resolve().parent.parent / "feedwright"
MODULES = ["feedwright.plans.current", "feedwright.plans.versions", "feedwright.plans.orders",
           "feedwright.plans.monitoring", "feedwright.plans.topics", "feedwright.plans.sales",
           "feedwright.plans.roundtrip", "feedwright.plans.fulfilment", "feedwright.plans.steps", "feedwright.streaming.jobs"]
TABLES = ["order_lines", "order_headers", "accounts", "item_master", "order_types",
          "order_type_names", "topic_messages", "schema_registry", "return_references"]
SQL_FILES = sorted(PACKAGE.rglob("*.sql"))


def query_function(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def duckdb_result(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    import pandas as pd
    return pd.DataFrame(rel.fetchall(), columns=cols, dtype=object)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sql_file, scale):
    from conftest import data_root
    base = f"{data_root()}/{scale}"
    expected = duckdb_result(base, sql_file.read_text())
    actual = spark_to_pandas(query_function(sql_file.stem)(spark, base))
    assert list(actual.columns) == list(expected.columns)
    assert_same_bag(actual, expected)
