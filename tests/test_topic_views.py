"""Views built on decoded topics, checked against a pure-Python decode of the archive."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from feedwright.plans import parties, sales, topics
from feedwright.sources.catalog import ORG_UNIT_TOPIC, PARTY_TOPIC

from compare import assert_same_bag, spark_to_pandas


def current_of(df: pd.DataFrame, key: str) -> pd.DataFrame:
    df = df.drop(columns=["partition", "offset", "schema_id"]).drop_duplicates()
    df = df.assign(_s=df.scn.map(int), _t=df.op_ts.map(int)).sort_values(["_s", "_t"])
    last = df.groupby(key, as_index=False).tail(1)
    return last[last.op_type != "D"].drop(columns=["_s", "_t"])


def test_enriched_orders(spark, sf0001):
    inputs = sales.sales_inputs(sales.Feeds(spark, sf0001))
    # Every version of every input multiplies the rows, so a few orders are enough.
    few = [r.HEADER_ID for r in inputs.headers.select("HEADER_ID").distinct().orderBy("HEADER_ID").limit(10).collect()]
    inputs.headers = inputs.headers.filter(inputs.headers.HEADER_ID.isin(few))

    def by(name, key):
        found = {}
        for r in getattr(inputs, name).collect():
            if r[key] is not None:
                found.setdefault(r[key], []).append(r)
        return lambda value: found.get(value, [])
    types, names = by("order_types", "TRANSACTION_TYPE_ID"), by("type_names", "TRANSACTION_TYPE_ID")
    accounts, owners = by("accounts", "CUST_ACCOUNT_ID"), by("parties", "PARTY_ID")
    orgs = by("org_units", "ORGANIZATION_ID")
    want = [(p.PARTY_ID, t.TRANSACTION_TYPE_ID, h.HEADER_ID, h.ORDER_TYPE_ID, h.SHIP_FROM_ORG_ID, h.SOLD_TO_ORG_ID,
             h.ORDERED_DATE, t.ATTRIBUTE4, t.ATTRIBUTE6, a.CUST_ACCOUNT_ID, o.ORGANIZATION_ID)
            for h in inputs.headers.collect() for t in types(h.ORDER_TYPE_ID) for _ in names(t.TRANSACTION_TYPE_ID)
            for a in accounts(h.SOLD_TO_ORG_ID) for p in owners(a.PARTY_ID) for o in orgs(h.SHIP_FROM_ORG_ID)]
    assert_same_bag(spark_to_pandas(
        sales.order_headers_enriched(spark, sf0001).filter(F.col("HEADER_ID").isin(few))),
                    pd.DataFrame(want, columns=sales.ORDER_COLUMNS, dtype=object))


def test_readback_preview_is_the_first_rows(spark, sf001):
    got = spark_to_pandas(sales.sales_lines_readback(spark, sf001))
    full = spark_to_pandas(sales.sales_lines(spark, sf001))
    assert len(got) == min(20, len(full))
    order = sales.READBACK_ORDER + [c for c in sales.SALES_COLUMNS if c not in sales.READBACK_ORDER]
    first = full.astype(object).sort_values(order, na_position="first", kind="mergesort").head(20)
    assert_same_bag(got, first)


def test_connected_groups_follow_long_chains(spark):
    # A made-up chain of 100 nodes linked pairwise through shared tokens.
    rows = [(i, f"t{i}") for i in range(100)] + [(i + 1, f"t{i}") for i in range(99)]
    groups = parties.connected_groups(spark.createDataFrame(rows, "node long, token string"))
    assert {r.group_id for r in groups.collect()} == {0}
