"""The enriched sales view: order lines joined with their order, order type,
type name, customer account, party, shipping organisation and item.

One join serves every variant. It takes batch or streaming inputs, each
predicate can be switched off, and the inputs can be whole change feeds
(every version counts, bag semantics) or their current state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.current_state import latest_versions
from feedwright.operators.decode import decode_topic, rejected
from feedwright.operators.relational import join_on, join_using, preview, shape
from feedwright.sinks.tables import ParquetTable, Target, read_table, write_table
from feedwright.sources.catalog import (
    ACCOUNTS, ITEM_MASTER, ORDER_HEADERS, ORDER_LINES, ORDER_TYPE_NAMES, ORDER_TYPES,
    ORG_UNIT_TOPIC, PARTY_TOPIC)
from feedwright.sources.feeds import Feeds
from feedwright.session import new_run_dir

# Output columns of the sales view, in order.
SALES_COLUMNS = [
    "PARTY_ID", "TRANSACTION_TYPE_ID", "HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID",
    "SOLD_TO_ORG_ID", "ORDERED_DATE", "CREATION_DATE", "LAST_UPDATE_DATE",
    "LINE_CATEGORY_CODE", "UNIT_LIST_PRICE", "ORDERED_QUANTITY", "ORDERED_ITEM",
    "ATTRIBUTE4", "ATTRIBUTE6", "CUST_ACCOUNT_ID", "ORGANIZATION_ID", "DESCRIPTION",
    "SEGMENT1",
]

# The order-level subset, without lines or items.
ORDER_COLUMNS = [
    "PARTY_ID", "TRANSACTION_TYPE_ID", "HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID",
    "SOLD_TO_ORG_ID", "ORDERED_DATE", "ATTRIBUTE4", "ATTRIBUTE6", "CUST_ACCOUNT_ID",
    "ORGANIZATION_ID",
]

# Nine fields published per row by the JSON field feed, in order.
JSON_FIELDS = [
    "CREATION_DATE", "LAST_UPDATE_DATE", "ORDERED_DATE", "ATTRIBUTE4", "ATTRIBUTE6",
    "DESCRIPTION", "UNIT_LIST_PRICE", "ORDERED_QUANTITY", "ORDERED_ITEM",
]

# Columns each input contributes to the join.
_LINE_COLS = ["HEADER_ID", "CREATION_DATE", "LAST_UPDATE_DATE", "LINE_CATEGORY_CODE",
              "UNIT_LIST_PRICE", "ORDERED_QUANTITY", "ORDERED_ITEM"]
_HEADER_COLS = ["HEADER_ID", "ORDER_TYPE_ID", "SHIP_FROM_ORG_ID", "SOLD_TO_ORG_ID", "ORDERED_DATE"]


@dataclass(frozen=True)
class SalesParams:
    """Predicates of the sales view; ``None`` switches one off.

    Defaults: closed lines updated since 2022-01-01, organisations of business
    group 101, items of the master organisation 105, US type names.
    """

    status: str | None = "CLOSED"
    since: str | dt.date | None = "2022-01-01"
    business_group: int | None = 101
    item_org: int | None = 105
    language: str | None = "US"


NO_PREDICATES = SalesParams(None, None, None, None, None)


@dataclass
class SalesInputs:
    lines: DataFrame
    headers: DataFrame
    order_types: DataFrame
    type_names: DataFrame
    accounts: DataFrame
    parties: DataFrame
    org_units: DataFrame
    items: DataFrame

    def current(self) -> "SalesInputs":
        """Every input reduced to its current state: newest version per key, deletes gone."""
        return SalesInputs(
            lines=latest_versions(self.lines, ORDER_LINES.keys,
                                  columns=_LINE_COLS + ["FLOW_STATUS_CODE"]),
            headers=latest_versions(self.headers, ORDER_HEADERS.keys, columns=_HEADER_COLS),
            order_types=latest_versions(self.order_types, ORDER_TYPES.keys,
                                        columns=["ATTRIBUTE4", "ATTRIBUTE6"]),
            type_names=latest_versions(self.type_names, ORDER_TYPE_NAMES.keys, columns=[]),
            accounts=latest_versions(self.accounts, ACCOUNTS.keys, columns=["PARTY_ID"]),
            parties=latest_versions(self.parties, ("PARTY_ID",), columns=[]),
            org_units=latest_versions(self.org_units, ("ORGANIZATION_ID",),
                                      columns=["BUSINESS_GROUP_ID"]),
            items=latest_versions(self.items, ITEM_MASTER.keys, columns=["SEGMENT1", "DESCRIPTION"]),
        )


#: Fields that the sales view needs from topic records: keys, a predicate's column and the order of versions.
TOPIC_FIELDS = ["PARTY_ID", "ORGANIZATION_ID", "BUSINESS_GROUP_ID", "scn", "op_ts", "op_type"]


def decoded_topic(feeds: Feeds, topic: str, fields: list[str] | None = None) -> DataFrame:
    """The validly decoded values of a topic; damaged values and tombstones skipped."""
    return decode_topic(feeds.messages, feeds.registry, topic, on_error="drop", fields=fields)


def decoded_sales_topics(feeds: Feeds) -> DataFrame:
    """Every party and organisation message read once: its fields, or why it was refused and its ``value``."""
    both = decode_topic(feeds.messages, feeds.registry, (PARTY_TOPIC, ORG_UNIT_TOPIC), on_error="keep",
                        fields=TOPIC_FIELDS, passthrough=("topic", "partition", "offset", "value"))
    return both.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))


def sales_inputs(feeds: Feeds, topics: DataFrame | None = None) -> SalesInputs:
    """The eight inputs of the sales view, read with their declared schemas.

    ``topics`` holds the result of ``decoded_sales_topics``, where that is written already.
    """
    def records(topic: str, fields: list[str]) -> DataFrame:
        if topics is None:
            return decoded_topic(feeds, topic, fields)
        return topics.filter((F.col("topic") == topic) & F.col("reject_reason").isNull()).select(*fields)

    return SalesInputs(
        lines=feeds.order_lines, headers=feeds.order_headers,
        order_types=feeds.order_types, type_names=feeds.order_type_names,
        accounts=feeds.accounts,
        parties=records(PARTY_TOPIC, [c for c in TOPIC_FIELDS if c not in ("ORGANIZATION_ID", "BUSINESS_GROUP_ID")]),
        org_units=records(ORG_UNIT_TOPIC, TOPIC_FIELDS[1:]),
        items=feeds.item_master)


#: Columns of a quarantine table.
REJECT_COLUMNS = ["topic", "partition", "offset", "reject_reason", "value"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def needed_rows(inputs: SalesInputs, params: SalesParams = SalesParams(), with_line_id: bool = False) -> SalesInputs:
    """The rows of each input that pass the predicates, with the columns that the sales view needs."""
    where = []
    if params.status is not None:
        where.append(F.col("FLOW_STATUS_CODE") == params.status)
    if params.since is not None:
        where.append(F.col("LAST_UPDATE_DATE") >= F.lit(_date(params.since)))
    return SalesInputs(
        lines=shape(inputs.lines, (["LINE_ID"] if with_line_id else []) + _LINE_COLS, where),
        headers=shape(inputs.headers, _HEADER_COLS),
        order_types=shape(inputs.order_types, ["TRANSACTION_TYPE_ID", "ATTRIBUTE4", "ATTRIBUTE6"]),
        type_names=shape(inputs.type_names, ["TRANSACTION_TYPE_ID"],
                         [F.col("LANGUAGE") == params.language] if params.language is not None else []),
        accounts=shape(inputs.accounts, ["CUST_ACCOUNT_ID", "PARTY_ID"]),
        parties=shape(inputs.parties, ["PARTY_ID"]),
        org_units=shape(inputs.org_units, ["ORGANIZATION_ID"],
                        [F.col("BUSINESS_GROUP_ID") == F.lit(params.business_group)]
                        if params.business_group is not None else []),
        items=shape(inputs.items, ["SEGMENT1", "DESCRIPTION"],
                    [F.col("ORGANIZATION_ID") == F.lit(params.item_org)]
                    if params.item_org is not None else []))


def join_orders(needed: SalesInputs) -> DataFrame:
    """Headers joined with order type, type name, organisation, account and party.

    Small, fixed dimensions (types, names, organisations) come first so that
    their selective predicates shrink the orders before the joins that
    shuffle: accounts and parties.
    """
    df = join_on(needed.headers, needed.order_types, "ORDER_TYPE_ID", "TRANSACTION_TYPE_ID")
    df = join_using(df, needed.type_names, "TRANSACTION_TYPE_ID")
    df = join_on(df, needed.org_units, "SHIP_FROM_ORG_ID", "ORGANIZATION_ID")
    df = join_on(df, needed.accounts, "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID")
    return join_using(df, needed.parties, "PARTY_ID")


def join_sales(needed: SalesInputs, columns: list[str | Column] = SALES_COLUMNS, tasks: int | None = None) -> DataFrame:
    """``columns`` of all eight inputs joined.

    Versions that differ only in columns the view leaves out, and replays, only
    repeat rows. So equal records of every input but the lines are counted
    before the joins, and the rows are repeated at the end, when ``columns`` are
    computed. With ``tasks`` that end is spread evenly over as many, whatever
    keys the rows were joined on: few joined rows can make very many.
    """
    copies = {name: f"_{name}" for name in vars(needed) if name != "lines"}
    counted = replace(needed, **{name: df.groupBy(*df.columns).agg(F.count("*").alias(copies[name]))
                                 for name, df in vars(needed).items() if name in copies})
    df = join_on(join_using(join_orders(counted), needed.lines, "HEADER_ID"), counted.items, "ORDERED_ITEM", "SEGMENT1")
    if tasks:
        df = df.repartition(tasks, "HEADER_ID", "ORDERED_ITEM")
    df = df.select(*columns, reduce(mul, map(F.col, copies.values())).alias("_copies"))
    return df.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies")


def enriched_orders(inputs: SalesInputs, params: SalesParams = SalesParams()) -> DataFrame:
    """Headers joined with order type, type name, account, party and organisation."""
    return join_orders(needed_rows(inputs, params))


def sales_view(inputs: SalesInputs, params: SalesParams = SalesParams(),
               with_line_id: bool = False) -> DataFrame:
    """The 19-column sales view (plus ``LINE_ID`` first when asked)."""
    return join_sales(needed_rows(inputs, params, with_line_id), (["LINE_ID"] if with_line_id else []) + SALES_COLUMNS)


def json_message(columns: list[str]) -> Column:
    """One JSON object per row as ``value``; null fields left out, dates ISO."""
    return F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value")


def text_message(columns: list[str]) -> Column:
    """One ``{v1, v2, ...}`` text per row as ``value``: raw values, ``null`` for nulls, not reversible."""
    return F.struct(*columns).cast("string").alias("value")


def to_json_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows as JSON messages."""
    return df.select(json_message(columns or df.columns))


def to_text_messages(df: DataFrame) -> DataFrame:
    """The rows as text messages."""
    return df.select(text_message(df.columns))


# ---------------------------------------------------------------------------
# Batch jobs over a feed location.

def sales_lines(spark: SparkSession, base: str, params: SalesParams = SalesParams()) -> DataFrame:
    """Closed order lines since a date, with order, type, US name, account, party,
    shipping organisation and master item; every version of every record counts."""
    return sales_view(sales_inputs(Feeds(spark, base)), params)


def run_sales_lines(spark: SparkSession, base: str, target: Target,
                    quarantine: Target | None = None,
                    params: SalesParams = SalesParams()) -> None:
    """Stand-alone job: replace the result table's content with the sales view.

    Damaged topic messages replace the content of ``quarantine`` instead of
    failing the job. Each message is decoded once for both.
    """
    feeds, topics = Feeds(spark, base), f"{new_run_dir(spark, 'sales-topics')}/decoded"
    decoded_sales_topics(feeds).write.parquet(topics)
    decoded = spark.read.parquet(topics)
    if quarantine is not None:
        write_table(rejected(decoded).select(*REJECT_COLUMNS), quarantine, "overwrite")
    write_table(sales_view(sales_inputs(feeds, decoded), params), target, "overwrite")


def current_sales_lines(spark: SparkSession, base: str,
                        params: SalesParams = SalesParams()) -> DataFrame:
    """The sales view over the current state of every feed, with ``LINE_ID`` first."""
    return sales_view(sales_inputs(Feeds(spark, base)).current(), params, with_line_id=True)


def order_headers_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Order-level join without lines or items, every language and business group."""
    inputs = sales_inputs(Feeds(spark, base))
    return enriched_orders(inputs, NO_PREDICATES).select(*ORDER_COLUMNS)


def join_rounded_org_keys(spark: SparkSession, base: str) -> DataFrame:
    """Headers to accounts on keys rounded to whole numbers (halves away from zero)."""
    feeds = Feeds(spark, base)
    headers = shape(feeds.order_headers, ["HEADER_ID", "SOLD_TO_ORG_ID"])
    accounts = shape(feeds.accounts, ["CUST_ACCOUNT_ID", "PARTY_ID"])
    return (join_on(headers, accounts, "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID", round_keys=True)
            .select("HEADER_ID", "SOLD_TO_ORG_ID", "CUST_ACCOUNT_ID", "PARTY_ID"))


# Preview order of the read-back: these columns first, then the rest in output order.
READBACK_ORDER = ["HEADER_ID", "ORDERED_ITEM", "LAST_UPDATE_DATE", "CUST_ACCOUNT_ID",
                  "PARTY_ID", "TRANSACTION_TYPE_ID", "UNIT_LIST_PRICE", "ORDERED_QUANTITY"]


def sales_lines_readback(spark: SparkSession, base: str, target: Target | None = None) -> DataFrame:
    """Write the sales view to its result table, read it back with the stored
    schema and preview the first twenty rows in a fixed order."""
    if target is None:
        target = ParquetTable(new_run_dir(spark, "sales-lines-table"))
    run_sales_lines(spark, base, target)
    return preview(read_table(spark, target), 20, READBACK_ORDER)


def sales_lines_json_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every unfiltered sales row as one JSON message (batch form)."""
    return to_json_messages(sales_view(sales_inputs(Feeds(spark, base)), NO_PREDICATES))


