"""Declared schemas and keys of the change feeds.

A decoded feed holds one row per change record: the source table's columns,
upper case as in the source, followed by the seven-column capture envelope.
Topics hold framed Avro messages whose schemas live in a registry table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The capture envelope that ends every change record, in order.
ENVELOPE = ["table", "scn", "op_type", "op_ts", "current_ts", "row_id", "username"]

# Column types used by the feeds, by their SQL names.
_TYPES = {
    "DOUBLE": T.DoubleType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "BINARY": T.BinaryType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct_of(columns: str) -> T.StructType:
    """A nullable struct from ``"NAME TYPE, NAME TYPE, ..."`` with the types above.

    Built without a Spark session, so schemas can be declared at import time.
    """
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name.upper()], True))
    return T.StructType(fields)


_ENVELOPE_STRUCT = T.StructType([T.StructField(n, T.StringType(), True) for n in ENVELOPE])


@dataclass(frozen=True)
class FeedSpec:
    """A decoded change feed: storage name, key columns and business columns."""

    name: str
    keys: tuple[str, ...]
    business_ddl: str
    source_table: str = ""
    business: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        cols = tuple(struct_of(self.business_ddl).fieldNames())
        object.__setattr__(self, "business", cols)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(struct_of(self.business_ddl).fields + _ENVELOPE_STRUCT.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.business) + ENVELOPE


ORDER_LINES = FeedSpec(
    "order_lines", ("LINE_ID",),
    "LINE_ID DOUBLE, HEADER_ID DOUBLE, LINE_NUMBER DOUBLE, ORG_ID DOUBLE, "
    "ORDERED_ITEM STRING, INVENTORY_ITEM_ID DOUBLE, ORDERED_QUANTITY DOUBLE, "
    "ORDER_QUANTITY_UOM STRING, UNIT_LIST_PRICE DOUBLE, UNIT_SELLING_PRICE DOUBLE, "
    "LINE_CATEGORY_CODE STRING, FLOW_STATUS_CODE STRING, SHIP_FROM_ORG_ID DOUBLE, "
    "SCHEDULE_SHIP_DATE DATE, ACTUAL_SHIPMENT_DATE DATE, CREATION_DATE DATE, "
    "LAST_UPDATE_DATE DATE",
    "OPSDB.ONT.OE_ORDER_LINES_ALL")

ORDER_HEADERS = FeedSpec(
    "order_headers", ("HEADER_ID",),
    "HEADER_ID DOUBLE, ORG_ID DOUBLE, ORDER_TYPE_ID DOUBLE, ORDER_NUMBER DOUBLE, "
    "VERSION_NUMBER DOUBLE, ORDERED_DATE DATE, REQUEST_DATE DATE, SOLD_TO_ORG_ID DOUBLE, "
    "SHIP_FROM_ORG_ID DOUBLE, SHIP_TO_ORG_ID DOUBLE, CUST_PO_NUMBER STRING, "
    "TRANSACTIONAL_CURR_CODE STRING, FLOW_STATUS_CODE STRING, BOOKED_FLAG STRING, "
    "OPEN_FLAG STRING, SHIPPING_INSTRUCTIONS STRING, CREATION_DATE DATE, "
    "LAST_UPDATE_DATE DATE",
    "OPSDB.ONT.OE_ORDER_HEADERS_ALL")

ACCOUNTS = FeedSpec(
    "accounts", ("CUST_ACCOUNT_ID",),
    "CUST_ACCOUNT_ID BIGINT, PARTY_ID BIGINT, ACCOUNT_NUMBER STRING, STATUS STRING, "
    "CUSTOMER_TYPE STRING, CUSTOMER_CLASS_CODE STRING, ACCOUNT_NAME STRING, "
    "CREATION_DATE DATE, LAST_UPDATE_DATE DATE",
    "OPSDB.AR.HZ_CUST_ACCOUNTS")

ITEM_MASTER = FeedSpec(
    "item_master", ("INVENTORY_ITEM_ID", "ORGANIZATION_ID"),
    "INVENTORY_ITEM_ID DOUBLE, ORGANIZATION_ID DOUBLE, SEGMENT1 STRING, DESCRIPTION STRING, "
    "PRIMARY_UOM_CODE STRING, ITEM_TYPE STRING, INVENTORY_ITEM_STATUS_CODE STRING, "
    "LIST_PRICE_PER_UNIT DOUBLE, CREATION_DATE DATE, LAST_UPDATE_DATE DATE",
    "OPSDB.INV.MTL_SYSTEM_ITEMS_B")

ORDER_TYPES = FeedSpec(
    "order_types", ("TRANSACTION_TYPE_ID",),
    "TRANSACTION_TYPE_ID DOUBLE, TRANSACTION_TYPE_CODE STRING, ORDER_CATEGORY_CODE STRING, "
    "START_DATE_ACTIVE DATE, END_DATE_ACTIVE DATE, CURRENCY_CODE STRING, ATTRIBUTE4 STRING, "
    "ATTRIBUTE6 STRING, ORG_ID DOUBLE, CREATION_DATE DATE, LAST_UPDATE_DATE DATE",
    "OPSDB.ONT.OE_TRANSACTION_TYPES_ALL")

ORDER_TYPE_NAMES = FeedSpec(
    "order_type_names", ("TRANSACTION_TYPE_ID", "LANGUAGE"),
    "TRANSACTION_TYPE_ID DOUBLE, LANGUAGE STRING, SOURCE_LANG STRING, NAME STRING, "
    "DESCRIPTION STRING, CREATION_DATE DATE, LAST_UPDATE_DATE DATE",
    "OPSDB.ONT.OE_TRANSACTION_TYPES_TL")

# Which sale a return line sends back. Kept apart from the feeds of the sales view.
RETURN_REFERENCES = FeedSpec(
    "return_references", ("RETURN_LINE_ID",),
    "RETURN_LINE_ID BIGINT, REFERENCE_LINE_ID BIGINT, RETURN_REASON_CODE STRING, CREATION_DATE DATE, LAST_UPDATE_DATE DATE",
    "OPSDB.ONT.RETURN_REFERENCES")

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (ORDER_LINES, ORDER_HEADERS, ACCOUNTS, ITEM_MASTER, ORDER_TYPES,
                 ORDER_TYPE_NAMES)
}

# Topics carried as framed Avro messages, with the key of their records.
PARTY_TOPIC = "OPSDB.AR.HZ_PARTIES"
ORG_UNIT_TOPIC = "OPSDB.HR.HR_ALL_ORGANIZATION_UNITS"
TOPIC_KEYS = {PARTY_TOPIC: ("PARTY_ID",), ORG_UNIT_TOPIC: ("ORGANIZATION_ID",)}

# A topic archive: the columns a message broker hands to a consumer.
TOPIC_MESSAGES_SCHEMA = struct_of(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT")

SCHEMA_REGISTRY_SCHEMA = struct_of("subject STRING, version INT, schema_id INT, schema_json STRING")

# Storage names of the two archive tables.
TOPIC_MESSAGES = "topic_messages"
SCHEMA_REGISTRY = "schema_registry"
