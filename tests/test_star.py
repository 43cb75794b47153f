"""The star schema against a plain search for the version in force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedwright.plans import star
from feedwright.plans.orders import current_lines
from feedwright.sources.feeds import Feeds

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_name_the_versions_in_force(spark, folder, tmp_path):
    base = f"{data_root()}/{folder}"
    feeds, versions = Feeds(spark, base), {}
    for name, (feed, key, columns) in star.DIMENSIONS.items():
        versions[name] = defaultdict(list)
        for r in feeds.feed(feed).collect():
            if name != "item" or r.ORGANIZATION_ID == 105:
                versions[name][r[key]].append(r)

    def in_force(name, key, at):
        order = lambda r: (int(r.scn), int(r.op_ts), [(r[c] is not None, r[c]) for c in star.DIMENSIONS[name][2]],
                           r.op_type)
        found = max((r for r in versions[name][key] if int(r.op_ts) <= at), key=order, default=None) if key is not None else None
        return None if found is None or found.op_type == "D" else found

    closed = defaultdict(list)
    for r in feeds.order_lines.filter("FLOW_STATUS_CODE = 'CLOSED'").collect():
        closed[r.LINE_ID].append(int(r.op_ts))
    want = {}
    for r in current_lines(feeds, ["HEADER_ID", "ORDERED_ITEM", "FLOW_STATUS_CODE", "LAST_UPDATE_DATE", "LINE_CATEGORY_CODE",
                                   "UNIT_LIST_PRICE", "ORDERED_QUANTITY"]).collect():
        if r.FLOW_STATUS_CODE == "CLOSED" and str(r.LAST_UPDATE_DATE) >= "2022-01-01":
            at = min(closed[r.LINE_ID])
            h = in_force("header", r.HEADER_ID, at)
            a, t = h and in_force("account", h.SOLD_TO_ORG_ID, at), h and in_force("type", h.ORDER_TYPE_ID, at)
            i = in_force("item", r.ORDERED_ITEM, at)
            want[r.LINE_ID] = (at, r.HEADER_ID, h and h.scn, h and h.ORDERED_DATE, a and a.CUST_ACCOUNT_ID, a and a.scn,
                               t and t.TRANSACTION_TYPE_ID, t and t.scn, t and t.ATTRIBUTE4, r.ORDERED_ITEM, i and i.scn,
                               i and i.DESCRIPTION)
    for _ in range(2):  # loading again adds nothing
        facts = star.sales_star_load(spark, base, folder=str(tmp_path / "star"))
    got = facts.select("LINE_ID", F.unix_millis("closed_at"), "HEADER_ID", "header_scn", "ORDERED_DATE", "CUST_ACCOUNT_ID",
                       "account_scn", "TRANSACTION_TYPE_ID", "type_scn", "ATTRIBUTE4", "ORDERED_ITEM", "item_scn",
                       "DESCRIPTION").collect()
    assert len(got) == len(want) > 0
    assert {r.LINE_ID: tuple(r[1:]) for r in got} == want
