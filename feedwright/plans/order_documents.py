"""One nested document per order, published for search and service screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.current_state import latest_versions
from feedwright.operators.relational import exact_key_match
from feedwright.plans.orders import current_accounts_of, current_headers, current_lines, current_parties_of
from feedwright.session import new_run_dir
from feedwright.sinks.topics import ArchivedTopic, TopicTarget, read_archived_topic, write_topic
from feedwright.sources.catalog import ORDER_TYPE_NAMES
from feedwright.sources.feeds import Feeds

LINE_FIELDS = ["LINE_ID", "LINE_NUMBER", "ORDERED_ITEM", "ORDERED_QUANTITY", "UNIT_SELLING_PRICE",
               "LINE_CATEGORY_CODE", "FLOW_STATUS_CODE"]


def nested_orders(feeds: Feeds, language: str = "US") -> DataFrame:
    """Every current order with its customer, order type and all its current lines.

    Lines are sorted by number, then id. A missing account, party or type name
    is null, and an order without lines has an empty list.
    """
    lines = (current_lines(feeds, ["HEADER_ID"] + LINE_FIELDS).groupBy("HEADER_ID")
             .agg(F.sort_array(F.collect_list(F.struct("LINE_NUMBER", "LINE_ID", F.struct(*LINE_FIELDS).alias("line"))))
                  .alias("_sorted"))
             .select("HEADER_ID", F.col("_sorted.line").alias("lines")))
    parties = current_parties_of(feeds, ["PARTY_NAME"]).select("PARTY_ID", "PARTY_NAME")
    customers = (current_accounts_of(feeds, ["PARTY_ID", "ACCOUNT_NAME"]).join(parties, "PARTY_ID", "left")
                 .select("CUST_ACCOUNT_ID", "ACCOUNT_NAME", "PARTY_NAME"))
    names = (latest_versions(feeds.order_type_names, ORDER_TYPE_NAMES.keys, columns=["NAME"])
             .filter(F.col("LANGUAGE") == language)
             .select(F.col("TRANSACTION_TYPE_ID").alias("ORDER_TYPE_ID"), F.col("NAME").alias("order_type")))
    headers = current_headers(feeds, ["ORDER_NUMBER", "ORDERED_DATE", "FLOW_STATUS_CODE", "SOLD_TO_ORG_ID",
                                      "ORDER_TYPE_ID"])
    return (headers.join(customers, exact_key_match(headers, "SOLD_TO_ORG_ID", customers, "CUST_ACCOUNT_ID"), "left")
                   .join(names, "ORDER_TYPE_ID", "left")
                   .join(lines, "HEADER_ID", "left")
                   .select("HEADER_ID", "ORDER_NUMBER", "ORDERED_DATE", "FLOW_STATUS_CODE", "ACCOUNT_NAME",
                           "PARTY_NAME", "order_type", F.coalesce("lines", F.array()).alias("lines")))


def order_documents(spark: SparkSession, base: str, target: TopicTarget | None = None) -> DataFrame:
    """Publish each order as one JSON message keyed by its id; return the published documents."""
    target = target or ArchivedTopic("ORDERS.DOCUMENTS", new_run_dir(spark, "order-documents"))
    documents = nested_orders(Feeds(spark, base))
    write_topic(documents.select(
        F.col("HEADER_ID").cast("string").alias("key"),
        F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"}).alias("value")), target)
    if not isinstance(target, ArchivedTopic):
        return documents
    published = read_archived_topic(spark, target)
    return published.select(F.from_json(F.col("value").cast("string"), documents.schema).alias("d")).select("d.*")
