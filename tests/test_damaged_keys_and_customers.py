"""Keys to capture again, merged customers, and steps of the sales view against plain versions of their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedwright.plans import parties, sales, steps, topics
from feedwright.sources.feeds import Feeds

from compare import assert_same_bag, spark_to_pandas


def test_steps_of_the_sales_view(spark, sf0001):
    """Whole records, a numeric filter and two joins against the same rule in pandas."""
    feeds = Feeds(spark, sf0001)
    party = spark_to_pandas(topics.decode_party_topic(spark, sf0001).select(*topics.PARTY_FIELDS))
    assert_same_bag(spark_to_pandas(steps.project_all_fields(spark, sf0001)), party)
    orgs = spark_to_pandas(topics.decode_org_unit_topic(spark, sf0001))
    chosen = orgs[orgs.BUSINESS_GROUP_ID == 101]
    assert 0 < len(chosen) < len(orgs)
    assert_same_bag(spark_to_pandas(steps.filter_numeric_equals(spark, sf0001)), chosen[["ORGANIZATION_ID", "BUSINESS_GROUP_ID", "NAME"]])
    accounts = spark_to_pandas(feeds.accounts.select("CUST_ACCOUNT_ID", "PARTY_ID"))
    assert_same_bag(spark_to_pandas(steps.join_parties(spark, sf0001)), accounts.merge(party[["PARTY_ID", "PARTY_NAME"]], on="PARTY_ID"))
    headers = spark_to_pandas(feeds.order_headers.select("HEADER_ID", "SHIP_FROM_ORG_ID").filter(F.col("SHIP_FROM_ORG_ID").isNotNull()))
    joined = headers.merge(chosen[["ORGANIZATION_ID"]], left_on="SHIP_FROM_ORG_ID", right_on="ORGANIZATION_ID")
    assert_same_bag(spark_to_pandas(steps.join_org_units(spark, sf0001)), joined)


def test_quarantine_is_replaced_when_the_job_runs_again(spark, sf0001, tmp_path):
    tables = [sales.ParquetTable(str(tmp_path / name)) for name in ("sales", "quarantine")]
    for _ in range(2):
        sales.run_sales_lines(spark, sf0001, *tables)
    assert spark.read.parquet(tables[1].path).count() == topics.quarantine_bad_messages(spark, sf0001).count()
