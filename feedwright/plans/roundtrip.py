"""Carry a keyed table through a change topic and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.current_state import latest_versions
from feedwright.operators.decode import decode_topic
from feedwright.operators.encode import encode_topic, record_schema, registry_rows
from feedwright.plans.current import capture_snapshot
from feedwright.session import new_run_dir
from feedwright.sinks.topics import ArchivedTopic, read_archived_topic, write_topic
from feedwright.sources.catalog import ACCOUNTS, ENVELOPE
from feedwright.sources.feeds import Feeds

ACCOUNTS_TOPIC = "OPSDB.AR.HZ_CUST_ACCOUNTS"
# Columns of the account table that are never null, carried as plain (non-union) Avro types.
ACCOUNTS_REQUIRED = ["CUST_ACCOUNT_ID", "PARTY_ID", "ACCOUNT_NUMBER", "STATUS",
                     "CREATION_DATE", "LAST_UPDATE_DATE"]


def account_schemas(df: DataFrame) -> tuple[str, str]:
    """Key schema {CUST_ACCOUNT_ID long} and value schema (business columns, then envelope)."""
    key = record_schema(df, ["CUST_ACCOUNT_ID"], ["CUST_ACCOUNT_ID"])
    value = record_schema(df, list(ACCOUNTS.business) + ENVELOPE, ACCOUNTS_REQUIRED)
    return key, value


def encode_accounts(df: DataFrame, key_id: int = 90, value_id: int = 91) -> DataFrame:
    """Account change records as framed Avro keys and values."""
    key_schema, value_schema = account_schemas(df)
    return encode_topic(df, list(ACCOUNTS.business) + ENVELOPE, value_schema, value_id,
                        ["CUST_ACCOUNT_ID"], key_schema, key_id, keep=["CUST_ACCOUNT_ID"])


def register_account_schemas(spark: SparkSession, df: DataFrame, topic: str,
                             key_id: int = 90, value_id: int = 91, version: int = 1) -> DataFrame:
    """Registry rows that register the account key and value schemas under their ids."""
    key_schema, value_schema = account_schemas(df)
    return registry_rows(spark, [(f"{topic}-key", version, key_id, key_schema),
                                 (f"{topic}-value", version, value_id, value_schema)])


def encode_accounts_topic(spark: SparkSession, base: str, key_id: int = 90,
                          value_id: int = 91, registry_path: str | None = None) -> DataFrame:
    """Current accounts, with their own envelope, as framed Avro ready to publish.

    The key and value schemas are appended to a registry table under their ids.
    """
    current = latest_versions(Feeds(spark, base).accounts, ACCOUNTS.keys)
    registry_path = registry_path or new_run_dir(spark, "schema-registry")
    (register_account_schemas(spark, current, ACCOUNTS_TOPIC, key_id, value_id)
        .write.mode("append").parquet(registry_path))
    return encode_accounts(current, key_id, value_id)


def table_feed_roundtrip(spark: SparkSession, base: str, scn: str = "30000000000",
                         op_ts: str = "1735689600000", key_id: int = 90, value_id: int = 91,
                         folder: str | None = None) -> DataFrame:
    """Current accounts -> snapshot change records -> framed Avro -> topic -> typed rows."""
    folder = folder or new_run_dir(spark, "account-roundtrip")
    current = (latest_versions(Feeds(spark, base).accounts, ACCOUNTS.keys, columns=ACCOUNTS.business)
               .select(*ACCOUNTS.business))
    records = capture_snapshot(current, list(ACCOUNTS.keys), ACCOUNTS_TOPIC, scn, op_ts)
    registry_path = f"{folder}/registry"
    (register_account_schemas(spark, records, ACCOUNTS_TOPIC, key_id, value_id)
        .write.mode("append").parquet(registry_path))
    topic = ArchivedTopic(ACCOUNTS_TOPIC, f"{folder}/topic")
    write_topic(encode_accounts(records, key_id, value_id), topic)
    registry = spark.read.parquet(registry_path)
    decoded = decode_topic(read_archived_topic(spark, topic), registry, ACCOUNTS_TOPIC,
                           on_error="fail")
    return decoded.select(*ACCOUNTS.business, F.col("op_type"))
