"""Feed monitoring: volumes, capture lag, freshness, skew and late or
out-of-order records, plus sketch-based estimates that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.envelope import as_long, utc_date, utc_hour
from feedwright.functions.keys import key_text
from feedwright.operators.current_state import distinct_records, latest_versions
from feedwright.sources.catalog import FEEDS, ORDER_LINES
from feedwright.sources.feeds import Feeds

HOUR_MS = 3_600_000


def all_feeds(feeds: Feeds, *extra: str) -> DataFrame:
    """The envelope of every decoded feed in one frame, with the feed's key text.

    Only the narrow columns each report needs are read, so the union scans a
    few columns per feed. ``_key`` is null when any key part is null.
    """
    out = None
    for spec in FEEDS.values():
        df = feeds.feed(spec.name)
        has_key = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.keys))
        part = df.select(F.col("table"), F.col("op_ts"), F.col("current_ts"), F.col("op_type"),
                         F.when(has_key, key_text(df, spec.keys)).alias("_key"),
                         *[F.col(c) for c in extra])
        out = part if out is None else out.unionByName(part)
    return out


def capture_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and day of change: records, mean and greatest capture lag, and lags over an hour."""
    df = (all_feeds(Feeds(spark, base))
          .withColumn("_op", as_long("op_ts")).withColumn("_cap", as_long("current_ts"))
          .filter(F.col("_op").isNotNull() & F.col("_cap").isNotNull())
          .withColumn("_lag", F.col("_cap") - F.col("_op")))
    return (df.groupBy("table", utc_date(F.col("_op")).alias("day"))
              .agg(F.count("*").alias("records"), F.avg("_lag").alias("mean_lag_ms"),
                   F.max("_lag").alias("max_lag_ms"),
                   F.count(F.when(F.col("_lag") > HOUR_MS, 1)).alias("over_1h")))


def late_change_records(spark: SparkSession, base: str, threshold_ms: int = HOUR_MS) -> DataFrame:
    """Distinct line records captured more than ``threshold_ms`` after the change."""
    df = distinct_records(Feeds(spark, base).order_lines)
    op, cap = as_long("op_ts"), as_long("current_ts")
    return (df.select("LINE_ID", "scn", "op_type", F.timestamp_millis(op).alias("op_time"),
                      F.timestamp_millis(cap).alias("capture_time"), (cap - op).alias("lag_ms"))
              .filter(F.col("lag_ms") > threshold_ms))


def hot_keys_by_changes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per feed, the ``k`` keys with the most distinct change records."""
    feeds = Feeds(spark, base)
    out = None
    for spec in FEEDS.values():
        df = distinct_records(feeds.feed(spec.name))
        has_key = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in spec.keys))
        part = df.filter(has_key).select("table", key_text(df, spec.keys).alias("key_text"))
        out = part if out is None else out.unionByName(part)
    counts = out.groupBy("table", "key_text").agg(F.count("*").alias("changes"))
    w = Window.partitionBy("table").orderBy(F.col("changes").desc(), F.col("key_text"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("table", F.col("rank").cast("int"), "key_text", "changes"))


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: records, distinct records, keys, latest change and capture, deletes."""
    feeds = Feeds(spark, base)
    out = None
    for spec in FEEDS.values():
        df = feeds.feed(spec.name)
        has_key = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in spec.keys))
        # Collapse replays first: each distinct record once, with its multiplicity.
        uniq = (df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
                  .select("table", "op_type", "_n",
                          as_long("op_ts").alias("_op"), as_long("current_ts").alias("_cap"),
                          F.when(has_key, key_text(df, spec.keys)).alias("_key")))
        out = uniq if out is None else out.unionByName(uniq)
    return (out.groupBy("table")
               .agg(F.sum("_n").cast("bigint").alias("records"),
                    F.count("*").alias("distinct_records"),
                    F.count_distinct("_key").alias("keys"),
                    F.timestamp_millis(F.max("_op")).alias("last_change"),
                    F.timestamp_millis(F.max("_cap")).alias("last_capture"),
                    F.count(F.when(F.col("op_type") == "D", 1)).alias("deletes")))


def hourly_volume(df: DataFrame) -> DataFrame:
    """Change records per feed, UTC hour of change and operation type."""
    hour = utc_hour(as_long("op_ts"))
    return (df.withColumn("hour", hour).filter(F.col("hour").isNotNull())
              .groupBy("table", "hour", "op_type").agg(F.count("*").alias("records")))


def change_volume_hourly_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the hourly change volume (the streaming job lives in ``streaming``)."""
    return hourly_volume(all_feeds(Feeds(spark, base)))


def change_volume_spikes(spark: SparkSession, base: str, window_hours: int = 168,
                         sigmas: float = 3.0, min_records: int = 10) -> DataFrame:
    """Hours whose volume exceeds the previous week's mean by ``sigmas`` deviations.

    Every hour between a feed's first and last counted hour takes part, with
    0 for empty hours; the hour grid depends on the time span, not the data size.
    """
    hourly = (hourly_volume(all_feeds(Feeds(spark, base)))
              .groupBy("table", "hour").agg(F.sum("records").alias("records")))
    grid = (hourly.groupBy("table").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
                  .select("table", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR")))
                          .alias("hour")))
    full = (grid.join(hourly, ["table", "hour"], "left")
                .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("table").orderBy("hour")
    prev = w.rowsBetween(-window_hours, -1)
    scored = (full.withColumn("_i", F.row_number().over(w))
                  .withColumn("baseline_mean", F.avg("records").over(prev))
                  .withColumn("baseline_std", F.stddev_pop("records").over(prev)))
    return (scored.filter((F.col("_i") > window_hours)
                          & (F.col("records") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
                          & (F.col("records") >= min_records))
                  .select("table", "hour", "records", "baseline_mean", "baseline_std"))


# Size of the HyperLogLog sketches, as log2 of their register count. With
# 2**15 registers the standard error is about 0.6%, so a 5% bound is roughly
# nine standard errors; below a few thousand keys the sketch keeps a list of
# hashed keys and is practically exact. Sketches merge across tasks, so only
# one small sketch per group crosses the shuffle.
SKETCH_LG_K = 15


def approx_distinct(c: Column) -> Column:
    """Estimated distinct count of ``c`` (numbers by exact value, via their text)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), SKETCH_LG_K)).cast("double")


def approx_changed_keys_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct keys changed per feed and UTC day, from mergeable sketches."""
    df = (all_feeds(Feeds(spark, base))
          .withColumn("day", utc_date(as_long("op_ts")))
          .filter(F.col("_key").isNotNull() & F.col("day").isNotNull()))
    return (df.groupBy("table", "day")
              .agg(approx_distinct(F.col("_key")).alias("approx_keys")))


def approx_distinct_customers_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ordering accounts per month of order date."""
    h = Feeds(spark, base).order_headers
    h = h.filter(F.col("ORDERED_DATE").isNotNull() & F.col("SOLD_TO_ORG_ID").isNotNull())
    return (h.groupBy(F.trunc("ORDERED_DATE", "month").alias("month"))
             .agg(approx_distinct(F.col("SOLD_TO_ORG_ID")).alias("approx_accounts")))


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their counts.

    One scan: counts per value are combined inside each task before the
    shuffle, so a hot value costs one row per task; the total comes from the
    same aggregated rows through a scalar subquery.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.filter(F.col(column).isNotNull() & (F.col("_n") >= F.lit(share) * total))
                  .select(column, F.col("_n").alias("approx_records")))


def approx_heavy_hitter_items(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Ordered items behind at least one percent of all line change records."""
    return heavy_hitters(Feeds(spark, base).order_lines, "ORDERED_ITEM", share)


# Accuracy of percentile sketches: rank error of at most 1/10000.
QUANTILE_ACCURACY = 10_000


def approx_line_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of current line value per shipping organisation."""
    lines = latest_versions(Feeds(spark, base).order_lines, ORDER_LINES.keys,
                            columns=["SHIP_FROM_ORG_ID", "ORDERED_QUANTITY", "UNIT_SELLING_PRICE"])
    lines = lines.filter(F.col("SHIP_FROM_ORG_ID").isNotNull()
                         & F.col("ORDERED_QUANTITY").isNotNull()
                         & F.col("UNIT_SELLING_PRICE").isNotNull())
    value = F.col("ORDERED_QUANTITY") * F.col("UNIT_SELLING_PRICE")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lines.groupBy("SHIP_FROM_ORG_ID")
                 .agg(F.count("*").alias("n"), q.alias("_q"))
                 .select("SHIP_FROM_ORG_ID", "n", F.col("_q")[0].alias("p50"),
                         F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


