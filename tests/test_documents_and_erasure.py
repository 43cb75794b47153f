"""Order documents, erased parties, missing references and channel sales against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest

from feedwright.operators.current_state import latest_versions
from feedwright.plans import order_documents, orders, sales
from feedwright.sources.catalog import ORDER_TYPE_NAMES, ORG_UNIT_TOPIC, PARTY_TOPIC
from feedwright.sources.feeds import Feeds

from compare import assert_same_bag, spark_to_pandas
from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_documents(spark, folder):
    base = f"{data_root()}/{folder}"
    feeds = Feeds(spark, base)
    lines = defaultdict(list)
    for r in orders.current_lines(feeds, ["HEADER_ID"] + order_documents.LINE_FIELDS).collect():
        lines[r.HEADER_ID].append(tuple(r[c] for c in order_documents.LINE_FIELDS))
    accounts = {r.CUST_ACCOUNT_ID: r for r in orders.current_accounts_of(feeds, ["PARTY_ID", "ACCOUNT_NAME"]).collect()}
    parties = {r.PARTY_ID: r.PARTY_NAME for r in orders.current_parties_of(feeds, ["PARTY_NAME"]).collect()}
    names = {r.TRANSACTION_TYPE_ID: r.NAME for r in latest_versions(
        feeds.order_type_names, ORDER_TYPE_NAMES.keys, columns=["NAME"]).collect() if r.LANGUAGE == "US"}
    want = {}
    for h in orders.current_headers(feeds, ["ORDER_NUMBER", "ORDERED_DATE", "FLOW_STATUS_CODE", "SOLD_TO_ORG_ID",
                                            "ORDER_TYPE_ID"]).collect():
        a = accounts.get(h.SOLD_TO_ORG_ID)
        want[h.HEADER_ID] = (h.ORDER_NUMBER, h.ORDERED_DATE, h.FLOW_STATUS_CODE, a and a.ACCOUNT_NAME,
                             a and parties.get(a.PARTY_ID), names.get(h.ORDER_TYPE_ID),
                             sorted(lines[h.HEADER_ID], key=lambda x: (x[1], x[0])))
    got = order_documents.order_documents(spark, base).collect()
    assert len(got) == len(want) > 0
    assert {r.HEADER_ID: (*r[1:7], [tuple(x) for x in r.lines]) for r in got} == want


def test_monthly_sales_by_channel(spark, sf0001):
    want = defaultdict(lambda: [0, 0.0])
    for r in sales.current_sales_lines(spark, sf0001).collect():
        total = want[r.LAST_UPDATE_DATE.replace(day=1), r.ATTRIBUTE4, r.ATTRIBUTE6]
        total[0] += 1
        if r.ORDERED_QUANTITY is not None and r.UNIT_LIST_PRICE is not None:
            total[1] += r.ORDERED_QUANTITY * r.UNIT_LIST_PRICE * (-1 if r.LINE_CATEGORY_CODE == "RETURN" else 1)
    columns = ["month", "ATTRIBUTE4", "ATTRIBUTE6", "lines", "net_amount"]
    assert_same_bag(spark_to_pandas(orders.monthly_sales_by_channel(spark, sf0001)),
                    pd.DataFrame([(*k, *v) for k, v in want.items()], columns=columns, dtype=object))
