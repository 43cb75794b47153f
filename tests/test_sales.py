"""The sales view against a brute-force join, key semantics, and its messages."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedwright.operators.relational import join_on
from feedwright.plans import sales
from feedwright.streaming import jobs

from compare import assert_same_bag, spark_to_pandas


def brute_force(spark, base, params=sales.SalesParams(), current=False):
    """The view computed with pandas merges over collected inputs."""
    inputs = sales.sales_inputs(sales.Feeds(spark, base))
    if current:
        inputs = inputs.current()
    p = {n: spark_to_pandas(getattr(inputs, n)) for n in
         ("lines", "headers", "order_types", "type_names", "accounts", "parties", "org_units", "items")}
    lines = p["lines"]
    if params.status is not None:
        lines = lines[lines.FLOW_STATUS_CODE == params.status]
    if params.since is not None:
        since = dt.date.fromisoformat(params.since)
        lines = lines[lines.LAST_UPDATE_DATE.map(lambda d: d is not None and d >= since)]
    names = p["type_names"]
    if params.language is not None:
        names = names[names.LANGUAGE == params.language]
    orgs = p["org_units"]
    if params.business_group is not None:
        orgs = orgs[orgs.BUSINESS_GROUP_ID == params.business_group]
    items = p["items"]
    if params.item_org is not None:
        items = items[items.ORGANIZATION_ID == params.item_org]

    def nn(df, *cols):
        return df.dropna(subset=list(cols))

    line_cols = (["LINE_ID"] if current else []) + ["HEADER_ID", "CREATION_DATE", "LAST_UPDATE_DATE",
                                                   "LINE_CATEGORY_CODE", "UNIT_LIST_PRICE",
                                                   "ORDERED_QUANTITY", "ORDERED_ITEM"]
    h = nn(p["headers"], "HEADER_ID")[["HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID",
                                       "SOLD_TO_ORG_ID", "ORDERED_DATE"]]
    df = h.merge(nn(lines, "HEADER_ID")[line_cols], on="HEADER_ID")
    t = nn(p["order_types"], "TRANSACTION_TYPE_ID")[["TRANSACTION_TYPE_ID", "ATTRIBUTE4", "ATTRIBUTE6"]]
    df = nn(df, "ORDER_TYPE_ID").merge(t, left_on="ORDER_TYPE_ID", right_on="TRANSACTION_TYPE_ID")
    df = df.merge(nn(names, "TRANSACTION_TYPE_ID")[["TRANSACTION_TYPE_ID"]], on="TRANSACTION_TYPE_ID")
    a = nn(p["accounts"], "CUST_ACCOUNT_ID", "PARTY_ID")[["CUST_ACCOUNT_ID", "PARTY_ID"]]
    a = a.assign(_k=a.CUST_ACCOUNT_ID.astype(float))
    df = nn(df, "SOLD_TO_ORG_ID").merge(a, left_on="SOLD_TO_ORG_ID", right_on="_k").drop(columns="_k")
    df = df.merge(nn(p["parties"], "PARTY_ID")[["PARTY_ID"]], on="PARTY_ID")
    o = nn(orgs, "ORGANIZATION_ID")[["ORGANIZATION_ID"]]
    o = o.assign(_k=o.ORGANIZATION_ID.astype(float))
    df = nn(df, "SHIP_FROM_ORG_ID").merge(o, left_on="SHIP_FROM_ORG_ID", right_on="_k").drop(columns="_k")
    i = nn(items, "SEGMENT1")[["SEGMENT1", "DESCRIPTION"]]
    df = nn(df, "ORDERED_ITEM").merge(i, left_on="ORDERED_ITEM", right_on="SEGMENT1")
    return df[(["LINE_ID"] if current else []) + sales.SALES_COLUMNS]


@pytest.mark.parametrize("params", [sales.SalesParams(), sales.SalesParams(since="2021-06-01"),
                                    sales.NO_PREDICATES], ids=["reference", "earlier", "none"])
def test_sales_view_matches_brute_force(spark, sf0001, params):
    got = spark_to_pandas(sales.sales_view(sales.sales_inputs(sales.Feeds(spark, sf0001)), params))
    assert list(got.columns) == sales.SALES_COLUMNS
    assert_same_bag(got, brute_force(spark, sf0001, params))


def test_current_sales_view_matches_brute_force(spark, sf001):
    got = spark_to_pandas(sales.current_sales_lines(spark, sf001))
    assert_same_bag(got, brute_force(spark, sf001, current=True))


def test_ids_match_by_exact_value(spark):
    # Ids made up for the test: a long above 2**53, a noisy double, a null.
    big = 2**53
    left = spark.createDataFrame([(float(big), "a"), (10.4, "b"), (10.0, "c"), (None, "d")],
                                 "SOLD_TO_ORG_ID double, tag string")
    right = spark.createDataFrame([(big + 1, 1), (big, 2), (10, 3), (None, 4)],
                                  "CUST_ACCOUNT_ID bigint, PARTY_ID bigint")
    exact = {(r.tag, r.PARTY_ID) for r in join_on(left, right, "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID").collect()}
    assert exact == {("a", 2), ("c", 3)}
    rounded = {(r.tag, r.PARTY_ID) for r in
               join_on(left, right, "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID", round_keys=True).collect()}
    assert rounded == {("a", 2), ("b", 3), ("c", 3)}


def test_rounded_join_contains_exact_join(spark, sf001):
    r = sales.join_rounded_org_keys(spark, sf001)
    h = sales.Feeds(spark, sf001).order_headers
    a = sales.Feeds(spark, sf001).accounts
    exact = join_on(h, a, "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID").select(
        "HEADER_ID", "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID", "PARTY_ID")
    assert exact.exceptAll(r).count() == 0


def _parse_json(values, columns):
    rows = []
    for v in values:
        obj = json.loads(v)
        assert list(obj) == [c for c in columns if c in obj]
        rows.append({c: obj.get(c) for c in columns})
    return pd.DataFrame(rows, columns=columns, dtype=object)


def _as_json_types(df: pd.DataFrame) -> pd.DataFrame:
    return df.map(lambda v: v.isoformat() if isinstance(v, dt.date) else v)


def test_json_feed_parses_back_to_the_rows(spark, sf0001):
    got = jobs.sales_lines_json_feed(spark, sf0001)
    want = brute_force(spark, sf0001, sales.NO_PREDICATES)
    parsed = _parse_json([r.value for r in got.collect()], sales.SALES_COLUMNS)
    assert_same_bag(parsed, _as_json_types(want))


def test_json_fields_feed_parses_back_to_the_projection(spark, sf0001):
    got = jobs.sales_lines_json_fields(spark, sf0001)
    want = brute_force(spark, sf0001)[sales.JSON_FIELDS]
    parsed = _parse_json([r.value for r in got.collect()], sales.JSON_FIELDS)
    assert_same_bag(parsed, _as_json_types(want))


def test_text_feed_splits_back_to_the_rows(spark, sf0001):
    got = [r.value for r in jobs.sales_lines_text_feed(spark, sf0001).collect()]
    want = brute_force(spark, sf0001)
    doubles = {"TRANSACTION_TYPE_ID", "HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID",
               "SOLD_TO_ORG_ID", "UNIT_LIST_PRICE", "ORDERED_QUANTITY"}
    longs = {"PARTY_ID", "CUST_ACCOUNT_ID", "ORGANIZATION_ID"}
    rows = []
    for v in got:
        assert v.startswith("{") and v.endswith("}")
        parts = v[1:-1].split(", ")
        if len(parts) != len(sales.SALES_COLUMNS):
            continue
        row = {}
        for c, x in zip(sales.SALES_COLUMNS, parts):
            row[c] = None if x == "null" else float(x) if c in doubles else int(x) if c in longs else x
        rows.append(row)
    assert len(rows) == len(got)
    parsed = pd.DataFrame(rows, columns=sales.SALES_COLUMNS, dtype=object)
    assert_same_bag(parsed, _as_json_types(want))


@pytest.mark.parametrize("current_state", [False, True], ids=["versions", "current"])
def test_sales_view_on_odd_tables(spark, current_state):
    from conftest import data_root
    base = f"{data_root()}/odd"
    inputs = sales.sales_inputs(sales.Feeds(spark, base))
    if current_state:
        inputs = inputs.current()
    params = sales.SalesParams(since="2021-01-01")
    got = spark_to_pandas(sales.sales_view(inputs, params, with_line_id=current_state))
    assert_same_bag(got, brute_force(spark, base, params, current=current_state))


def test_rows_of_one_item_are_spread_and_repeated_for_equal_records(spark):
    """Orders made up for the test: all are for one item, and every record but the lines is there twice."""
    def twice(rows, schema):
        return spark.createDataFrame(rows * 2, schema)

    lines = spark.createDataFrame([(float(i), None, None, "ORDER", 1.0, float(i), "A-1") for i in range(60)],
                                  "HEADER_ID double, CREATION_DATE date, LAST_UPDATE_DATE date, LINE_CATEGORY_CODE string, "
                                  "UNIT_LIST_PRICE double, ORDERED_QUANTITY double, ORDERED_ITEM string")
    needed = sales.SalesInputs(
        lines=lines,
        headers=twice([(float(i), 1.0, 2.0, 3.0, None) for i in range(60)],
                      "HEADER_ID double, ORDER_TYPE_ID double, SHIP_FROM_ORG_ID double, SOLD_TO_ORG_ID double, ORDERED_DATE date"),
        order_types=twice([(1.0, "x", None)], "TRANSACTION_TYPE_ID double, ATTRIBUTE4 string, ATTRIBUTE6 string"),
        type_names=twice([(1.0,)], "TRANSACTION_TYPE_ID double"),
        accounts=twice([(3, 4)], "CUST_ACCOUNT_ID bigint, PARTY_ID bigint"),
        parties=twice([(4,)], "PARTY_ID bigint"),
        org_units=twice([(2,)], "ORGANIZATION_ID bigint"),
        items=twice([("A-1", "Made up")], "SEGMENT1 string, DESCRIPTION string"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with an item master too large to broadcast
    try:
        rows = sales.join_sales(needed, ["HEADER_ID"], tasks=8).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert Counter(r.HEADER_ID for r in rows) == {float(i): 2 ** 7 for i in range(60)}
    assert len({r.task for r in rows}) > 5
