"""Jobs that follow order lines after the order: returns, shipping promises and revisions of the intake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.amounts import line_amount, not_status, sum_or_zero
from feedwright.functions.envelope import as_long, utc_date, version_order
from feedwright.operators.current_state import latest_versions
from feedwright.operators.relational import exact_key_match
from feedwright.plans.orders import current_lines
from feedwright.sources.catalog import RETURN_REFERENCES
from feedwright.sources.feeds import Feeds


def returns_against_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every returned line with the sale it refers to, and what is wrong with it.

    ``finding`` is the first that applies: no reference, no such sale, another
    item, more returned than sold over all returns of the sale, or a higher
    price than was paid; else ok.
    """
    feeds = Feeds(spark, base)
    lines = current_lines(feeds, ["ORDERED_ITEM", "ORDERED_QUANTITY", "UNIT_SELLING_PRICE", "LINE_CATEGORY_CODE", "FLOW_STATUS_CODE"])
    references = latest_versions(feeds.return_references, RETURN_REFERENCES.keys, columns=["REFERENCE_LINE_ID", "RETURN_REASON_CODE"])
    returned = lines.filter((F.col("LINE_CATEGORY_CODE") == "RETURN") & not_status("CANCELLED"))
    returned = (returned.join(references, exact_key_match(returned, "LINE_ID", references, "RETURN_LINE_ID"), "left")
                        .select("LINE_ID", F.col("REFERENCE_LINE_ID").alias("sale_line_id"), "RETURN_REASON_CODE", "ORDERED_ITEM",
                                "ORDERED_QUANTITY", "UNIT_SELLING_PRICE"))
    totals = (returned.filter("sale_line_id IS NOT NULL").groupBy(F.col("sale_line_id").alias("sale"))
                      .agg(sum_or_zero(F.col("ORDERED_QUANTITY")).alias("returned_quantity")))
    sales = lines.filter(F.col("LINE_CATEGORY_CODE") == "ORDER").select(
        F.col("LINE_ID").alias("sold_line"), F.col("ORDERED_ITEM").alias("sold_item"), F.col("ORDERED_QUANTITY").alias("sold_quantity"),
        F.col("UNIT_SELLING_PRICE").alias("sold_price"))
    checked = returned.join(totals, returned["sale_line_id"] == totals["sale"], "left")
    checked = checked.join(sales, exact_key_match(checked, "sale_line_id", sales, "sold_line"), "left")
    finding = (F.when(F.col("sale_line_id").isNull(), "no reference").when(F.col("sold_line").isNull(), "no sale")
                .when(F.col("ORDERED_ITEM") != F.col("sold_item"), "other item")
                .when(F.col("returned_quantity") > F.col("sold_quantity") + 0.000001, "over quantity")
                .when(F.col("UNIT_SELLING_PRICE") > F.col("sold_price"), "over price").otherwise("ok"))
    return checked.select("LINE_ID", "sale_line_id", "RETURN_REASON_CODE", "sold_quantity", "returned_quantity", finding.alias("finding"))


def shipping_promises_kept(spark: SparkSession, base: str) -> DataFrame:
    """Per month and warehouse: shipped lines, and how they kept to the date first promised before they shipped.

    A line ships with its first record that has a shipment date. Promises are
    the schedule dates of the records before that one.
    """
    feeds = Feeds(spark, base)
    living = current_lines(feeds, []).select("LINE_ID")
    records = (feeds.order_lines.filter(F.col("LINE_CATEGORY_CODE") == "ORDER")
                    .select("LINE_ID", version_order().alias("at"), "SCHEDULE_SHIP_DATE", "ACTUAL_SHIPMENT_DATE", "SHIP_FROM_ORG_ID")
                    .join(living, "LINE_ID", "left_semi"))
    shipped = (records.filter("ACTUAL_SHIPMENT_DATE IS NOT NULL").groupBy("LINE_ID")
                      .agg(F.min(F.struct("at", "ACTUAL_SHIPMENT_DATE", "SHIP_FROM_ORG_ID")).alias("ship")))
    promised = (records.filter("SCHEDULE_SHIP_DATE IS NOT NULL").join(shipped, "LINE_ID").filter(F.col("at") < F.col("ship.at"))
                       .groupBy("LINE_ID").agg(F.min(F.struct("at", "SCHEDULE_SHIP_DATE"))["SCHEDULE_SHIP_DATE"].alias("promise"),
                                               (F.min("SCHEDULE_SHIP_DATE") < F.max("SCHEDULE_SHIP_DATE")).alias("moved")))
    day = F.col("ship.ACTUAL_SHIPMENT_DATE")
    return (shipped.join(promised, "LINE_ID", "left")
                   .groupBy(F.trunc(day, "month").alias("month"), F.col("ship.SHIP_FROM_ORG_ID").alias("SHIP_FROM_ORG_ID"))
                   .agg(F.count("*").alias("lines"), F.count("promise").alias("promised_lines"),
                        F.count_if(day <= F.col("promise")).alias("kept_lines"), F.count_if("moved").alias("moved_lines"),
                        F.avg(F.datediff(day, "promise")).alias("mean_days_late")))


def order_intake_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Order intake per month as known when the month ended, and as known now.

    Intake is the lines created in a month that aren't cancelled. A line can
    only count in months that one of its records names as its creation, so each
    line is looked at for those alone.
    """
    lines = Feeds(spark, base).order_lines.filter(F.col("LINE_ID").isNotNull())
    created = F.trunc("CREATION_DATE", "month")
    months = lines.select("LINE_ID", created.alias("month")).filter("month IS NOT NULL").distinct()
    captured = F.add_months(F.trunc(utc_date(as_long("current_ts")), "month"), 1)  # the month's end that first knows it
    line = F.struct(created.alias("created"), "FLOW_STATUS_CODE", line_amount().alias("amount"), "op_type")
    versions = lines.select("LINE_ID", F.struct(version_order().alias("at"), line.alias("line")).alias("version"), captured.alias("known"))
    states = versions.join(months, "LINE_ID").groupBy("LINE_ID", "month").agg(
        F.max(F.when(F.col("known") <= F.add_months("month", 1), F.col("version")))["line"].alias("reported"),
        F.max("version")["line"].alias("latest"))

    def counts(state: str) -> Column:
        s = F.col(state)
        return F.coalesce((s["created"] == F.col("month")) & ~s["op_type"].eqNullSafe("D") & ~s["FLOW_STATUS_CODE"].eqNullSafe("CANCELLED"),
                          F.lit(False))

    states = states.select("month", counts("reported").alias("was"), counts("latest").alias("is"),
                           F.col("reported.amount").alias("before"), F.col("latest.amount").alias("now")).filter("was OR is")
    return states.groupBy("month").agg(
        F.count_if("was").alias("reported_lines"), sum_or_zero(F.when(F.col("was"), F.col("before"))).alias("reported_amount"),
        F.count_if("is").alias("latest_lines"), sum_or_zero(F.when(F.col("is"), F.col("now"))).alias("latest_amount"),
        F.count_if((F.col("was") != F.col("is")) | ~F.col("before").eqNullSafe(F.col("now"))).alias("revised_lines"))
