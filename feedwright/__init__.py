"""feedwright: change-data-capture analytics on Spark.

Turns database change feeds and framed Avro topics into typed DataFrames,
reduces them to current state, joins them into an enriched sales view and
delivers results to tables or topics. Every operator is a
``DataFrame -> DataFrame`` function that serves batch and Structured
Streaming jobs alike.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
