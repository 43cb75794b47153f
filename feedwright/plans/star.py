"""Closed sales as a star schema: each line with the dimension versions in force when it closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long, as_number
from feedwright.operators.relational import exact_key_match
from feedwright.operators.sequence import neighbour, running_max
from feedwright.plans.orders import current_lines
from feedwright.session import new_run_dir
from feedwright.sinks.tables import ParquetTable, read_table, write_table
from feedwright.sources.feeds import Feeds

#: Per dimension: its feed, its key, and the columns it keeps.
DIMENSIONS = {
    "header": ("order_headers", "HEADER_ID", ["ORDERED_DATE", "SOLD_TO_ORG_ID", "ORDER_TYPE_ID"]),
    "account": ("accounts", "CUST_ACCOUNT_ID", ["CUSTOMER_CLASS_CODE"]),
    "type": ("order_types", "TRANSACTION_TYPE_ID", ["ATTRIBUTE4", "ATTRIBUTE6"]),
    "item": ("item_master", "SEGMENT1", ["DESCRIPTION"]),
}
FACT_COLUMNS = [
    "LINE_ID", "closed_at", "HEADER_ID", "header_scn", "ORDERED_DATE", "CUST_ACCOUNT_ID", "account_scn",
    "CUSTOMER_CLASS_CODE", "TRANSACTION_TYPE_ID", "type_scn", "ATTRIBUTE4", "ATTRIBUTE6", "ORDERED_ITEM", "item_scn",
    "DESCRIPTION", "LINE_CATEGORY_CODE", "UNIT_LIST_PRICE", "ORDERED_QUANTITY"]


def versions_in_force(feed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's versions with the time, in epoch milliseconds, that each was the newest one.

    The newest version at an instant is the one with the greatest scn of those
    changed by then, so a version that comes after a greater scn never counts.
    Deletes end the version before them. ``valid_to`` is null for the last one.
    """
    version = F.struct(as_number("scn").alias("number"), F.struct(*columns, "scn", "op_type").alias("record"))
    rows = (feed.withColumn("valid_from", as_long("op_ts")).filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
                .groupBy(key, "valid_from").agg(F.max(version).alias("v"))
                .select(key, "valid_from", "v.number", "v.record.*"))
    rows = running_max(rows, [key], F.col("valid_from"), F.col("number"), "earlier", include_current=False)
    rows = rows.filter(F.col("earlier").isNull() | (F.col("number") >= F.col("earlier")))
    rows = neighbour(rows, [key], [F.col("valid_from")], F.col("valid_from"), ["valid_from"], "next_", "next")
    return (rows.filter(~F.col("op_type").eqNullSafe("D"))
                .select(key, *columns, "scn", "valid_from", F.col("next_valid_from").alias("valid_to")))


def sales_facts(lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Join lines that have ``closed_ms`` with the version of each dimension in force then."""
    facts = lines
    for name, key in (("header", "HEADER_ID"), ("account", "SOLD_TO_ORG_ID"), ("type", "ORDER_TYPE_ID"),
                      ("item", "ORDERED_ITEM")):
        own = DIMENSIONS[name][1]
        versions = dimensions[name].withColumnRenamed("scn", f"{name}_scn")
        if own == key:
            versions, own = versions.withColumnRenamed(own, "_key"), "_key"
        then = (F.col("valid_from") <= F.col("closed_ms")) & (
            F.col("valid_to").isNull() | (F.col("closed_ms") < F.col("valid_to")))
        facts = (facts.join(versions, exact_key_match(facts, key, versions, own) & then, "left")
                      .drop("_key", "valid_from", "valid_to"))
    return facts.withColumn("closed_at", F.timestamp_millis("closed_ms")).select(*FACT_COLUMNS)


def sales_star_load(spark: SparkSession, base: str, status: str = "CLOSED", since: str = "2022-01-01",
                    item_org: int = 105, folder: str | None = None) -> DataFrame:
    """Replace the dimension tables and the fact table in ``folder``; return the facts.

    One row per current line with the status, changed since the date. Loading
    the same feeds again gives the same tables.
    """
    feeds, folder = Feeds(spark, base), folder or new_run_dir(spark, "sales-star")
    dimensions = {}
    for name, (feed, key, columns) in DIMENSIONS.items():
        records = feeds.feed(feed)
        if name == "item":
            records = records.filter(F.col("ORGANIZATION_ID") == item_org)
        table = ParquetTable(f"{folder}/{name}_versions")
        write_table(versions_in_force(records, key, columns), table, "overwrite")
        dimensions[name] = read_table(spark, table)
    closed = (feeds.order_lines.filter(F.col("FLOW_STATUS_CODE") == status)
                   .groupBy("LINE_ID").agg(F.min(as_long("op_ts")).alias("closed_ms")))
    lines = (current_lines(feeds, ["HEADER_ID", "ORDERED_ITEM", "LINE_CATEGORY_CODE", "UNIT_LIST_PRICE",
                                   "ORDERED_QUANTITY", "FLOW_STATUS_CODE", "LAST_UPDATE_DATE"])
             .filter((F.col("FLOW_STATUS_CODE") == status) & (F.col("LAST_UPDATE_DATE") >= F.lit(since).cast("date")))
             .drop("scn", "op_ts", "op_type").join(closed, "LINE_ID"))
    facts = ParquetTable(f"{folder}/sales")
    write_table(sales_facts(lines, dimensions), facts, "overwrite")
    return read_table(spark, facts)
