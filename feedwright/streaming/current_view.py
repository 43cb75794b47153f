"""The current-state sales view over feeds that arrive as streams.

Each feed is appended to a table of its own by Spark's file sink, whose log adds
a micro-batch completely and once. The newest version of every key over that
table is the feed's current state, so replaced and deleted rows drop out of the
view, whatever the order of arrival, and a restarted job goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.sales import SALES_COLUMNS, SalesInputs, SalesParams, decoded_sales_topics, sales_inputs, sales_view
from feedwright.session import new_run_dir
from feedwright.sinks.tables import read_table
from feedwright.sources.catalog import FEEDS
from feedwright.sources.feeds import Feeds
from feedwright.streaming.jobs import StreamPaths
from feedwright.streaming.runner import finish, write_stream

#: Attributes of ``SalesInputs`` and the feeds that fill them.
INPUTS = {"lines": "order_lines", "headers": "order_headers", "order_types": "order_types", "type_names": "order_type_names",
          "accounts": "accounts", "items": "item_master"}


def collect_changes(feeds: Feeds, paths: StreamPaths, trigger: dict | None = None) -> None:
    """Append what is new in the eight feeds to their tables; all feeds are read at the same time."""
    streams = {name: feeds.feed(name) for name in FEEDS} | {"topics": decoded_sales_topics(feeds)}
    started = [write_stream(df, paths.table(name), paths.checkpoint(name), trigger=trigger) for name, df in streams.items()]
    for query in started:
        finish(query)


def current_view(spark: SparkSession, base: str, paths: StreamPaths, params: SalesParams = SalesParams()) -> DataFrame:
    """The view over all changes collected so far, with ``LINE_ID`` first."""
    topics = sales_inputs(Feeds(spark, base), read_table(spark, paths.table("topics")))
    tables = {attribute: read_table(spark, paths.table(name)) for attribute, name in INPUTS.items()}
    inputs = SalesInputs(**tables, parties=topics.parties, org_units=topics.org_units)
    return sales_view(inputs.current(), params, with_line_id=True).select("LINE_ID", *SALES_COLUMNS)


def current_sales_lines_stream(spark: SparkSession, base: str, params: SalesParams = SalesParams(),
                               root: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Collect the changes of the eight feeds as streams and return the current-state sales view."""
    paths = StreamPaths(root or new_run_dir(spark, "current-sales-view"))
    collect_changes(Feeds(spark, base, stream=True, max_files_per_trigger=max_files_per_trigger), paths, trigger)
    return current_view(spark, base, paths, params)
