-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Every message of the topic archive once.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_messages
