"""Order analytics over the current state of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.amounts import line_amount, not_status, signed, sum_or_zero
from feedwright.operators.current_state import latest_versions
from feedwright.operators.relational import exact_key_match
from feedwright.plans.sales import current_sales_lines, decoded_topic
from feedwright.sources.catalog import (
    ACCOUNTS, ITEM_MASTER, ORDER_HEADERS, ORDER_LINES, ORDER_TYPE_NAMES, ORDER_TYPES,
    ORG_UNIT_TOPIC, PARTY_TOPIC)
from feedwright.sources.feeds import Feeds


def current_lines(feeds: Feeds, columns: list[str] | None = None) -> DataFrame:
    """Current order lines, reading only ``columns`` (plus key and envelope) when given."""
    return latest_versions(feeds.order_lines, ORDER_LINES.keys, columns=columns)


def current_headers(feeds: Feeds, columns: list[str] | None = None) -> DataFrame:
    return latest_versions(feeds.order_headers, ORDER_HEADERS.keys, columns=columns)


def current_accounts_of(feeds: Feeds, columns: list[str] | None = None) -> DataFrame:
    return latest_versions(feeds.accounts, ACCOUNTS.keys, columns=columns)


def current_parties_of(feeds: Feeds, columns: list[str] | None = None) -> DataFrame:
    return latest_versions(decoded_topic(feeds, PARTY_TOPIC), ("PARTY_ID",), columns=columns)


# Line columns that amounts are computed from.
AMOUNT_COLUMNS = ["ORDERED_QUANTITY", "UNIT_SELLING_PRICE", "LINE_CATEGORY_CODE"]


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per current order: its current lines, open lines and net amount after returns."""
    feeds = Feeds(spark, base)
    per_order = current_lines(feeds, ["HEADER_ID", "FLOW_STATUS_CODE"] + AMOUNT_COLUMNS).groupBy("HEADER_ID").agg(
        F.count("*").alias("lines"),
        F.count(F.when(not_status("CLOSED") & not_status("CANCELLED"), 1)).alias("open_lines"),
        F.sum(F.when(not_status("CANCELLED"), line_amount())).alias("net_amount"))
    headers = current_headers(feeds, []).select("HEADER_ID")
    return (headers.join(per_order, "HEADER_ID", "left")
                   .select("HEADER_ID",
                           F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                           F.coalesce("open_lines", F.lit(0)).cast("bigint").alias("open_lines"),
                           F.coalesce("net_amount", F.lit(0.0)).alias("net_amount")))


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Per customer account: number of orders, last order date and net amount."""
    feeds = Feeds(spark, base)
    line_net = (current_lines(feeds, ["HEADER_ID", "FLOW_STATUS_CODE"] + AMOUNT_COLUMNS)
                .filter(not_status("CANCELLED"))
                .groupBy("HEADER_ID").agg(F.sum(line_amount()).alias("_net")))
    orders = (current_headers(feeds, ["ORDERED_DATE", "SOLD_TO_ORG_ID", "FLOW_STATUS_CODE"])
              .filter(not_status("CANCELLED"))
              .select("HEADER_ID", "SOLD_TO_ORG_ID", "ORDERED_DATE")
              .join(line_net, "HEADER_ID", "left"))
    accounts = current_accounts_of(feeds, []).select("CUST_ACCOUNT_ID")
    joined = accounts.join(orders, exact_key_match(accounts, "CUST_ACCOUNT_ID",
                                                   orders, "SOLD_TO_ORG_ID"))
    return (joined.groupBy("CUST_ACCOUNT_ID")
                  .agg(F.count("*").alias("orders"),
                       F.max("ORDERED_DATE").alias("last_order_date"),
                       sum_or_zero(F.col("_net")).alias("net_amount")))


def daily_closed_sales(spark: SparkSession, base: str) -> DataFrame:
    """Closed current lines per day of last update and shipping organisation."""
    closed = (current_lines(Feeds(spark, base), ["FLOW_STATUS_CODE", "SHIP_FROM_ORG_ID",
                                                 "LAST_UPDATE_DATE"] + AMOUNT_COLUMNS)
              .filter(F.col("FLOW_STATUS_CODE") == "CLOSED"))
    return (closed.groupBy(F.col("LAST_UPDATE_DATE").alias("day"), "SHIP_FROM_ORG_ID")
                  .agg(F.count("*").alias("lines"),
                       sum_or_zero(signed(F.col("ORDERED_QUANTITY"))).alias("quantity"),
                       sum_or_zero(line_amount()).alias("net_amount")))


def top_customers_monthly(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the greatest net closed sales in each month.

    The rank filter lets Spark keep only each month's top rows inside every
    task before the shuffle (a partial window group limit).
    """
    feeds = Feeds(spark, base)
    closed = (current_lines(feeds, ["HEADER_ID", "FLOW_STATUS_CODE"] + AMOUNT_COLUMNS)
              .filter(F.col("FLOW_STATUS_CODE") == "CLOSED")
              .select("HEADER_ID", line_amount().alias("_amount")))
    headers = (current_headers(feeds, ["ORDERED_DATE", "SOLD_TO_ORG_ID"])
               .filter(F.col("ORDERED_DATE").isNotNull() & F.col("SOLD_TO_ORG_ID").isNotNull())
               .select("HEADER_ID", "SOLD_TO_ORG_ID",
                       F.trunc("ORDERED_DATE", "month").alias("month")))
    sales = (closed.join(headers, "HEADER_ID")
                   .groupBy("month", "SOLD_TO_ORG_ID")
                   .agg(F.sum("_amount").alias("net_amount")))
    w = Window.partitionBy("month").orderBy(F.col("net_amount").desc_nulls_last(),
                                            F.col("SOLD_TO_ORG_ID").asc())
    return (sales.withColumn("rank", F.row_number().over(w))
                 .filter(F.col("rank") <= k)
                 .select("month", F.col("rank").cast("int"), "SOLD_TO_ORG_ID", "net_amount"))


def top_items_by_revenue(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` items with the greatest net closed revenue; a distributed top-k."""
    closed = (current_lines(Feeds(spark, base), ["ORDERED_ITEM", "FLOW_STATUS_CODE"] + AMOUNT_COLUMNS)
              .filter((F.col("FLOW_STATUS_CODE") == "CLOSED") & F.col("ORDERED_ITEM").isNotNull()))
    per_item = closed.groupBy("ORDERED_ITEM").agg(F.count("*").alias("lines"),
                                                   F.sum(line_amount()).alias("net_amount"))
    top = per_item.orderBy(F.col("net_amount").desc_nulls_last(), F.col("ORDERED_ITEM")).limit(k)
    w = Window.orderBy(F.col("net_amount").desc_nulls_last(), F.col("ORDERED_ITEM"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "ORDERED_ITEM", "lines", "net_amount")


def returns_rate_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Per item: quantity ordered, quantity returned and their ratio."""
    lines = (current_lines(Feeds(spark, base), ["ORDERED_ITEM", "ORDERED_QUANTITY",
                                                "LINE_CATEGORY_CODE", "FLOW_STATUS_CODE"])
             .filter(not_status("CANCELLED") & F.col("ORDERED_ITEM").isNotNull()))
    cat = F.col("LINE_CATEGORY_CODE")
    agg = lines.groupBy("ORDERED_ITEM").agg(
        sum_or_zero(F.when(cat == "ORDER", F.col("ORDERED_QUANTITY"))).alias("ordered_qty"),
        sum_or_zero(F.when(cat == "RETURN", F.col("ORDERED_QUANTITY"))).alias("returned_qty"))
    return agg.withColumn("return_rate",
                          F.when(F.col("ordered_qty") != 0,
                                 F.col("returned_qty") / F.col("ordered_qty")))


def open_backlog_by_org(spark: SparkSession, base: str) -> DataFrame:
    """Booked or awaiting-shipment lines per shipping organisation and ship week (Monday)."""
    lines = (current_lines(Feeds(spark, base), ["ORDERED_QUANTITY", "UNIT_SELLING_PRICE",
                                                "FLOW_STATUS_CODE", "SHIP_FROM_ORG_ID",
                                                "SCHEDULE_SHIP_DATE"])
             .filter(F.col("FLOW_STATUS_CODE").isin("BOOKED", "AWAITING_SHIPPING")))
    return (lines.groupBy("SHIP_FROM_ORG_ID",
                          F.trunc("SCHEDULE_SHIP_DATE", "week").alias("week"))
                 .agg(F.count("*").alias("lines"),
                      sum_or_zero(F.col("ORDERED_QUANTITY")).alias("quantity"),
                      sum_or_zero(F.col("ORDERED_QUANTITY") * F.col("UNIT_SELLING_PRICE")).alias("value")))


# Languages in which order types are labelled.
LABEL_LANGUAGES = ["US", "F", "D", "ESA", "PTB", "ZHS"]


def order_type_labels(spark: SparkSession, base: str, languages: list[str] | None = None) -> DataFrame:
    """A display name for every current order type in every language, US as fallback."""
    feeds = Feeds(spark, base)
    langs = languages or LABEL_LANGUAGES
    types = (latest_versions(feeds.order_types, ORDER_TYPES.keys, columns=[])
             .select("TRANSACTION_TYPE_ID",
                     F.explode(F.array(*[F.lit(x) for x in langs])).alias("LANGUAGE")))
    names = latest_versions(feeds.order_type_names, ORDER_TYPE_NAMES.keys, columns=["NAME"])
    own = names.select("TRANSACTION_TYPE_ID", "LANGUAGE", F.col("NAME").alias("_own"))
    us = names.filter(F.col("LANGUAGE") == "US").select("TRANSACTION_TYPE_ID",
                                                        F.col("NAME").alias("_us"))
    return (types.join(own, ["TRANSACTION_TYPE_ID", "LANGUAGE"], "left")
                 .join(us, "TRANSACTION_TYPE_ID", "left")
                 .select("TRANSACTION_TYPE_ID", "LANGUAGE",
                         F.coalesce("_own", "_us").alias("name"),
                         F.col("_own").isNotNull().alias("translated")))


def party_account_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per party referenced by a current account: accounts, active accounts, name and type."""
    feeds = Feeds(spark, base)
    per_party = (current_accounts_of(feeds, ["PARTY_ID", "STATUS"]).groupBy("PARTY_ID")
                 .agg(F.count("*").alias("accounts"),
                      F.count(F.when(F.col("STATUS") == "A", 1)).alias("active_accounts")))
    parties = current_parties_of(feeds, ["PARTY_NAME", "PARTY_TYPE"]).select(
        "PARTY_ID", "PARTY_NAME", "PARTY_TYPE")
    return (per_party.filter(F.col("PARTY_ID").isNotNull())
                     .join(parties, "PARTY_ID", "left")
                     .select("PARTY_ID", "accounts", "active_accounts", "PARTY_NAME", "PARTY_TYPE"))


def monthly_sales_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Net sales of the current-state sales view per month, channel and express flag."""
    rows = current_sales_lines(spark, base)
    return (rows.groupBy(F.trunc("LAST_UPDATE_DATE", "month").alias("month"),
                         "ATTRIBUTE4", "ATTRIBUTE6")
                .agg(F.count("*").alias("lines"),
                     sum_or_zero(line_amount("UNIT_LIST_PRICE")).alias("net_amount")))


def _orphans(check: str, refs: DataFrame, ref_col: str, targets: DataFrame, target_col: str,
             code: bool = False) -> DataFrame:
    refs = refs.select(F.col(ref_col).alias("_ref")).filter(F.col("_ref").isNotNull())
    targets = targets.select(F.col(target_col).alias("_target"))
    missing = refs.join(targets, exact_key_match(refs, "_ref", targets, "_target"), "left_anti")
    counted = missing.groupBy("_ref").agg(F.count("*").alias("referencing"))
    ref_id = F.lit(None).cast("double") if code else F.col("_ref").cast("double")
    ref_code = F.col("_ref").cast("string") if code else F.lit(None).cast("string")
    return counted.select(F.lit(check).alias("check"), ref_id.alias("ref_id"),
                          ref_code.alias("ref_code"), "referencing")


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """References between current feeds that point at missing keys, per check and value."""
    feeds = Feeds(spark, base)
    lines = current_lines(feeds, ["HEADER_ID", "ORDERED_ITEM"])
    headers = current_headers(feeds, ["ORDER_TYPE_ID", "SOLD_TO_ORG_ID", "SHIP_FROM_ORG_ID"])
    accounts, parties = current_accounts_of(feeds, ["PARTY_ID"]), current_parties_of(feeds, [])
    types = latest_versions(feeds.order_types, ORDER_TYPES.keys, columns=[])
    names = latest_versions(feeds.order_type_names, ORDER_TYPE_NAMES.keys, columns=[])
    orgs = latest_versions(decoded_topic(feeds, ORG_UNIT_TOPIC), ("ORGANIZATION_ID",), columns=[])
    items = (latest_versions(feeds.item_master, ITEM_MASTER.keys, columns=["SEGMENT1"])
             .filter(F.col("ORGANIZATION_ID") == 105))
    us_names = names.filter(F.col("LANGUAGE") == "US")
    parts = [
        _orphans("line_header", lines, "HEADER_ID", headers, "HEADER_ID"),
        _orphans("header_account", headers, "SOLD_TO_ORG_ID", accounts, "CUST_ACCOUNT_ID"),
        _orphans("header_type", headers, "ORDER_TYPE_ID", types, "TRANSACTION_TYPE_ID"),
        _orphans("header_ship_org", headers, "SHIP_FROM_ORG_ID", orgs, "ORGANIZATION_ID"),
        _orphans("account_party", accounts, "PARTY_ID", parties, "PARTY_ID"),
        _orphans("line_item", lines, "ORDERED_ITEM", items, "SEGMENT1", code=True),
        _orphans("type_us_name", types, "TRANSACTION_TYPE_ID", us_names, "TRANSACTION_TYPE_ID"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row enters with probability ``fraction``; every non-empty stratum keeps one.

    The draw hashes the key with the seed, so it does not depend on how the
    data is partitioned. A stratum that drew nothing keeps its row with the
    smallest draw, found by a grouped ``min_by`` (partial aggregation, so a
    huge stratum is never gathered in one task).
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    drawn = df.withColumn("_u", u)
    picked = drawn.filter(F.col("_u") < fraction).drop("_u")
    cols = df.columns
    fallback = (drawn.groupBy(stratum)
                .agg(F.count(F.when(F.col("_u") < fraction, 1)).alias("_n"),
                     F.min_by(F.struct(*cols), F.col("_u")).alias("_row"))
                .filter(F.col("_n") == 0).select("_row.*"))
    return picked.unionByName(fallback.select(*cols))


def sample_lines_by_status(spark: SparkSession, base: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of current lines in every fulfilment status."""
    cols = ["LINE_ID", "FLOW_STATUS_CODE", "ORDERED_ITEM", "ORDERED_QUANTITY", "UNIT_SELLING_PRICE"]
    lines = current_lines(Feeds(spark, base), cols).select(*cols)
    return stratified_sample(lines, "FLOW_STATUS_CODE", "LINE_ID", fraction, seed)


def item_copurchase_pairs(spark: SparkSession, base: str, min_orders: int = 3) -> DataFrame:
    """Pairs of items ordered together in at least ``min_orders`` orders.

    A pair can only reach the threshold if each of its items does, so items
    below it are removed before the per-order pairing (the a-priori rule).
    """
    lines = (current_lines(Feeds(spark, base), ["HEADER_ID", "ORDERED_ITEM", "LINE_CATEGORY_CODE",
                                                "FLOW_STATUS_CODE"])
             .filter((F.col("LINE_CATEGORY_CODE") == "ORDER") & not_status("CANCELLED")
                     & F.col("ORDERED_ITEM").isNotNull() & F.col("HEADER_ID").isNotNull())
             .select("HEADER_ID", "ORDERED_ITEM").distinct())
    frequent = (lines.groupBy("ORDERED_ITEM").agg(F.count("*").alias("_orders"))
                     .filter(F.col("_orders") >= min_orders).select("ORDERED_ITEM"))
    baskets = lines.join(frequent, "ORDERED_ITEM", "left_semi")
    a = baskets.select("HEADER_ID", F.col("ORDERED_ITEM").alias("item_a"))
    b = baskets.select("HEADER_ID", F.col("ORDERED_ITEM").alias("item_b"))
    pairs = a.join(b, "HEADER_ID").filter(F.col("item_a") < F.col("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
                 .filter(F.col("orders") >= min_orders))
