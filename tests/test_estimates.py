"""Sketch estimates stay within their error bounds; samples and models behave."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long, utc_date
from feedwright.plans import monitoring, orders
from feedwright.sources.feeds import Feeds


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {r.month: r.approx_accounts for r in
           monitoring.approx_distinct_customers_monthly(spark, sf001).collect()}
    h = Feeds(spark, sf001).order_headers.filter("ORDERED_DATE IS NOT NULL AND SOLD_TO_ORG_ID IS NOT NULL")
    exact = {r.month: r.n for r in h.groupBy(F.trunc("ORDERED_DATE", "month").alias("month"))
             .agg(F.count_distinct("SOLD_TO_ORG_ID").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_changed_keys_within_five_percent(spark, sf001):
    est = {(r.table, r.day): r.approx_keys for r in
           monitoring.approx_changed_keys_daily(spark, sf001).collect()}
    df = (monitoring.all_feeds(Feeds(spark, sf001))
          .withColumn("day", utc_date(as_long("op_ts"))).filter("_key IS NOT NULL AND day IS NOT NULL"))
    exact = {(r.table, r.day): r.n for r in
             df.groupBy("table", "day").agg(F.count_distinct("_key").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_guarantee(spark, sf001):
    lines = Feeds(spark, sf001).order_lines
    n = lines.count()
    exact = {r.ORDERED_ITEM: r.c for r in lines.filter("ORDERED_ITEM IS NOT NULL")
             .groupBy("ORDERED_ITEM").agg(F.count("*").alias("c")).collect()}
    got = {r.ORDERED_ITEM: r.approx_records for r in
           monitoring.approx_heavy_hitter_items(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c / n >= 0.01} <= set(got)
    assert all(exact[k] / n >= 0.005 and abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_quantiles_within_rank_error(spark, sf001):
    got = monitoring.approx_line_value_quantiles(spark, sf001).collect()
    lines = orders.current_lines(Feeds(spark, sf001)).filter(
        "SHIP_FROM_ORG_ID IS NOT NULL AND ORDERED_QUANTITY IS NOT NULL AND UNIT_SELLING_PRICE IS NOT NULL")
    values = {}
    for r in lines.select("SHIP_FROM_ORG_ID", (F.col("ORDERED_QUANTITY") * F.col("UNIT_SELLING_PRICE")).alias("v")).collect():
        values.setdefault(r.SHIP_FROM_ORG_ID, []).append(r.v)
    assert {r.SHIP_FROM_ORG_ID for r in got} == set(values)
    for r in got:
        vs = values[r.SHIP_FROM_ORG_ID]
        assert r.n == len(vs)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in vs
            below = sum(v < x for v in vs) / len(vs)
            at_or_below = sum(v <= x for v in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    a = orders.sample_lines_by_status(spark, sf001, seed=5)
    b = orders.sample_lines_by_status(spark, sf001, seed=5)
    assert sorted(r.LINE_ID for r in a.collect()) == sorted(r.LINE_ID for r in b.collect())
    assert a.select("LINE_ID").distinct().count() == a.count()
    sizes = {r.FLOW_STATUS_CODE: r.n for r in orders.current_lines(Feeds(spark, sf001))
             .groupBy("FLOW_STATUS_CODE").agg(F.count("*").alias("n")).collect()}
    got = {r.FLOW_STATUS_CODE: r.n for r in a.groupBy("FLOW_STATUS_CODE").agg(F.count("*").alias("n")).collect()}
    for s, n in sizes.items():
        lo = max(1, 0.01 * n - 3 * math.sqrt(0.0099 * n) - 1)
        hi = 0.01 * n + 3 * math.sqrt(0.0099 * n) + 1
        assert lo <= got.get(s, 0) <= hi, (s, n, got.get(s))
