"""Groups of party records that likely describe the same customer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.envelope import as_long
from feedwright.operators.current_state import latest_versions
from feedwright.plans.sales import decoded_topic
from feedwright.session import ensure_checkpoint_dir, new_run_dir, ship_package
from feedwright.sources.catalog import ACCOUNTS, PARTY_TOPIC
from feedwright.sources.feeds import Feeds


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFKC, case-folded, trimmed, inner white space collapsed; Arrow-batched."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return names.map(one)


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph of (node, token) edges.

    Each round, every token takes the least label of its nodes and every node
    the least label of its tokens; both steps are grouped minimums, combined
    inside each task before the shuffle, so a token shared by a third of all
    nodes costs one row per task and no pairs of nodes are ever formed.
    Each node also takes the label of its label (pointer jumping), so long
    chains need a logarithmic number of rounds. Labels only decrease, so the
    rounds stop once no label changes; the lineage is cut with a checkpoint
    each round. Returns (node, group_id).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "token").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        token_min = (edges.join(labels, "node")
                          .groupBy("token").agg(F.min("label").alias("tlabel")))
        hop = (edges.join(token_min, "token")
                    .groupBy("node").agg(F.min("tlabel").alias("label")))
        # Pointer jumping: a node also takes its label's own label, so labels
        # travel along long chains in a logarithmic number of rounds.
        ahead = hop.select(F.col("node").alias("_via"), F.col("label").alias("_jump"))
        new = (hop.join(ahead, hop["label"] == ahead["_via"], "left")
                  .select("node", F.least("label", F.coalesce("_jump", "label")).alias("label"))
                  .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                      .filter(F.col("label") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "group_id")


def group_parties(parties: DataFrame) -> DataFrame:
    """``node`` (PARTY_ID) and ``group_id`` (the least of its group) of parties that have a name or an address."""
    ship_package(parties.sparkSession)
    names = (parties.select(F.col("PARTY_ID").alias("node"),
                            F.concat(F.lit("n:"), normalise_name("PARTY_NAME")).alias("token"))
                    .filter(F.col("token").isNotNull() & (F.col("token") != "n:")))
    mails = (parties.select(F.col("PARTY_ID").alias("node"),
                            F.concat(F.lit("e:"), F.lower(F.trim("EMAIL_ADDRESS"))).alias("token"))
                    .filter(F.col("token").isNotNull()))
    return connected_groups(names.unionByName(mails))


def party_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Current parties linked by equal normalised names or e-mail addresses, transitively."""
    groups = group_parties(latest_versions(decoded_topic(Feeds(spark, base), PARTY_TOPIC), ("PARTY_ID",),
                                           columns=["PARTY_NAME", "EMAIL_ADDRESS"]))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes, "group_id").filter(F.col("group_size") >= 2)
                  .select(F.col("node").alias("PARTY_ID"), "group_id", "group_size"))


MASTER_FIELDS = ["PARTY_NAME", "PARTY_TYPE", "COUNTRY", "CITY", "EMAIL_ADDRESS"]


def merged_customer_master(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One row per customer: duplicate parties merged, with the accounts of all of them.

    Each field takes the newest value that isn't blank. ``folder`` receives the
    tables ``party_master`` (PARTY_ID and its master_id) and ``accounts`` (the
    current accounts with their party replaced by the master).
    """
    folder, feeds = folder or new_run_dir(spark, "customer-master"), Feeds(spark, base)
    latest_versions(decoded_topic(feeds, PARTY_TOPIC), ("PARTY_ID",), columns=MASTER_FIELDS).write.parquet(f"{folder}/parties")
    parties = spark.read.parquet(f"{folder}/parties")
    groups = group_parties(parties).withColumnRenamed("node", "PARTY_ID")
    (parties.select("PARTY_ID").join(groups, "PARTY_ID", "left")
            .select("PARTY_ID", F.coalesce("group_id", "PARTY_ID").alias("master_id")).write.parquet(f"{folder}/party_master"))
    masters = spark.read.parquet(f"{folder}/party_master")
    (latest_versions(feeds.accounts, ACCOUNTS.keys, columns=ACCOUNTS.business).join(masters, "PARTY_ID")
        .withColumn("PARTY_ID", F.col("master_id")).select(*ACCOUNTS.business).write.parquet(f"{folder}/accounts"))

    def newest(field: str) -> Column:
        value = F.struct(as_long("op_ts").alias("at"), (-F.col("PARTY_ID")).alias("least"), F.col(field).alias("value"))
        return F.max(F.when(F.col(field).rlike(r"(?U)\S"), value))["value"].alias(field)

    customers = parties.join(masters, "PARTY_ID").groupBy("master_id").agg(
        F.count("*").alias("parties"), *[newest(c) for c in MASTER_FIELDS])
    accounts = (spark.read.parquet(f"{folder}/accounts").groupBy(F.col("PARTY_ID").alias("master_id"))
                     .agg(F.array_sort(F.collect_list("CUST_ACCOUNT_ID")).alias("accounts")))
    return (customers.join(accounts, "master_id", "left")
                     .withColumn("accounts", F.coalesce("accounts", F.array().cast("array<bigint>"))))
