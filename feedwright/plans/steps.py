"""The flagship job's individual steps, each runnable on its own over the feeds.

Every function takes (spark, base) and returns the DataFrame that step
produces, with the flagship's reference parameters, so a step can be
inspected, timed or tested in isolation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.relational import join_on, join_using, preview, shape
from feedwright.plans import sales
from feedwright.plans.sales import (
    JSON_FIELDS, READBACK_ORDER, decoded_topic, to_json_messages, to_text_messages)
from feedwright.session import new_run_dir
from feedwright.sinks.tables import ParquetTable, read_batches, read_table, write_batch
from feedwright.sinks.topics import ArchivedTopic, read_archived_topic, write_topic
from feedwright.sources.catalog import ORG_UNIT_TOPIC, PARTY_TOPIC
from feedwright.sources.feeds import Feeds
from feedwright.streaming.runner import finish, run_batches, write_stream

HEADER_FIELDS = ["HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID", "SOLD_TO_ORG_ID",
                 "ORDERED_DATE", "FLOW_STATUS_CODE"]
LINE_FIELDS = ["CREATION_DATE", "LAST_UPDATE_DATE", "LINE_CATEGORY_CODE", "UNIT_LIST_PRICE",
               "ORDERED_QUANTITY", "ORDERED_ITEM", "HEADER_ID"]
SINCE = dt.date(2022, 1, 1)


def project_fields(spark: SparkSession, base: str) -> DataFrame:
    """Named fields lifted out of the header records: six of the header's columns."""
    return shape(Feeds(spark, base).order_headers, HEADER_FIELDS)


def project_all_fields(spark: SparkSession, base: str) -> DataFrame:
    """The whole decoded party record flattened to columns, envelope included."""
    d = decoded_topic(Feeds(spark, base), PARTY_TOPIC)
    return d.drop("topic", "partition", "offset", "timestamp", "schema_id")


def filter_numeric_equals(spark: SparkSession, base: str) -> DataFrame:
    """Organisation units of business group 101."""
    orgs = decoded_topic(Feeds(spark, base), ORG_UNIT_TOPIC)
    return shape(orgs, ["ORGANIZATION_ID", "BUSINESS_GROUP_ID", "NAME"],
                 [F.col("BUSINESS_GROUP_ID") == 101])


def filter_string_equals(spark: SparkSession, base: str) -> DataFrame:
    """Order-type names in language 'US' (case-sensitive)."""
    return shape(Feeds(spark, base).order_type_names, ["TRANSACTION_TYPE_ID", "LANGUAGE", "NAME"],
                 [F.col("LANGUAGE") == "US"])


def filter_date_since(spark: SparkSession, base: str) -> DataFrame:
    """Line records last updated on or after 2022-01-01."""
    return shape(Feeds(spark, base).order_lines, ["LINE_ID"] + LINE_FIELDS,
                 [F.col("LAST_UPDATE_DATE") >= F.lit(SINCE)])


def filter_chained_unprojected(spark: SparkSession, base: str) -> DataFrame:
    """Closed lines since 2022-01-01, projected without the status they were filtered on."""
    return shape(Feeds(spark, base).order_lines, LINE_FIELDS,
                 [F.col("FLOW_STATUS_CODE") == "CLOSED", F.col("LAST_UPDATE_DATE") >= F.lit(SINCE)])


def join_headers_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every header record with every line record of its order (bag semantics)."""
    feeds = Feeds(spark, base)
    return join_using(shape(feeds.order_headers, HEADER_FIELDS[:5]),
                      shape(feeds.order_lines, LINE_FIELDS), "HEADER_ID")


def join_order_types(spark: SparkSession, base: str) -> DataFrame:
    """Headers with the two attributes of their order type."""
    feeds = Feeds(spark, base)
    types = shape(feeds.order_types, ["TRANSACTION_TYPE_ID", "ATTRIBUTE4", "ATTRIBUTE6"])
    return join_on(shape(feeds.order_headers, HEADER_FIELDS[:5]), types,
                   "ORDER_TYPE_ID", "TRANSACTION_TYPE_ID")


def join_order_type_names(spark: SparkSession, base: str) -> DataFrame:
    """Order types with their names: one row per language when no language is chosen."""
    feeds = Feeds(spark, base)
    return join_using(shape(feeds.order_types, ["TRANSACTION_TYPE_ID", "ATTRIBUTE4"]),
                      shape(feeds.order_type_names, ["TRANSACTION_TYPE_ID", "LANGUAGE"]),
                      "TRANSACTION_TYPE_ID")


def join_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Headers with their customer account: double ids against long ids, by exact value."""
    feeds = Feeds(spark, base)
    return join_on(shape(feeds.order_headers, ["HEADER_ID", "SOLD_TO_ORG_ID"]),
                   shape(feeds.accounts, ["CUST_ACCOUNT_ID", "PARTY_ID"]),
                   "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID")


def join_parties(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their decoded party, the second hop from order to customer."""
    feeds = Feeds(spark, base)
    return join_using(shape(feeds.accounts, ["CUST_ACCOUNT_ID", "PARTY_ID"]),
                      shape(decoded_topic(feeds, PARTY_TOPIC), ["PARTY_ID", "PARTY_NAME"]),
                      "PARTY_ID")


def join_org_units(spark: SparkSession, base: str) -> DataFrame:
    """Headers shipped from an organisation unit of business group 101."""
    feeds = Feeds(spark, base)
    orgs = shape(decoded_topic(feeds, ORG_UNIT_TOPIC), ["ORGANIZATION_ID"],
                 [F.col("BUSINESS_GROUP_ID") == 101])
    return join_on(shape(feeds.order_headers, ["HEADER_ID", "SHIP_FROM_ORG_ID"]), orgs,
                   "SHIP_FROM_ORG_ID", "ORGANIZATION_ID")


def join_items(spark: SparkSession, base: str) -> DataFrame:
    """Lines with the item they order from the master organisation 105."""
    feeds = Feeds(spark, base)
    items = shape(feeds.item_master, ["SEGMENT1", "DESCRIPTION"], [F.col("ORGANIZATION_ID") == 105])
    return join_on(shape(feeds.order_lines, ["LINE_ID", "ORDERED_ITEM"]), items,
                   "ORDERED_ITEM", "SEGMENT1")


def serialize_json_row(spark: SparkSession, base: str) -> DataFrame:
    """Each flagship row as one JSON object: null fields left out, dates ISO."""
    return to_json_messages(sales.sales_lines(spark, base))


def serialize_json_fields(spark: SparkSession, base: str) -> DataFrame:
    """Nine chosen fields of each flagship row as one JSON object."""
    return to_json_messages(sales.sales_lines(spark, base), JSON_FIELDS)


def serialize_text_row(spark: SparkSession, base: str) -> DataFrame:
    """Each flagship row as ``{v1, v2, ...}`` text."""
    return to_text_messages(sales.sales_lines(spark, base))


def sink_topic(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Publish the flagship rows as JSON messages to a topic and read the topic back."""
    topic = ArchivedTopic("SALES.LINES", folder or new_run_dir(spark, "sales-topic"))
    write_topic(serialize_json_row(spark, base), topic)
    return read_archived_topic(spark, topic)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty flagship rows in a fixed order, as a distributed top-k."""
    return preview(sales.sales_lines(spark, base), 20, READBACK_ORDER)


def stream_stream_join(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Header and line streams joined with both sides kept in state (no watermark)."""
    folder = folder or new_run_dir(spark, "header-line-stream")
    feeds = Feeds(spark, base, stream=True)
    joined = join_using(shape(feeds.order_headers, HEADER_FIELDS[:5]),
                        shape(feeds.order_lines, LINE_FIELDS), "HEADER_ID")  # many keys, so no salt
    target = ParquetTable(f"{folder}/table")
    finish(write_stream(joined, target, f"{folder}/checkpoint"))
    return read_table(spark, target)


def stream_foreach_batch(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """A batch action on every micro-batch: header fields written to a table, once even if a batch runs twice."""
    folder = folder or new_run_dir(spark, "foreach-batch")
    headers = shape(Feeds(spark, base, stream=True).order_headers, HEADER_FIELDS)
    finish(run_batches(headers, lambda batch, i: write_batch(batch, f"{folder}/table", i), f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/table", headers.schema)


def stream_checkpoint_resume(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """A stream stopped and started again on its checkpoint: nothing is read twice."""
    folder = folder or new_run_dir(spark, "resume")
    target = ParquetTable(f"{folder}/table")
    for _ in range(2):
        headers = shape(Feeds(spark, base, stream=True).order_headers, HEADER_FIELDS)
        finish(write_stream(headers, target, f"{folder}/checkpoint"))
    return read_table(spark, target)
