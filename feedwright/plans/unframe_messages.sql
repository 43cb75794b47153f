-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Every message split into magic byte, schema id and payload; nothing checked.
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN CAST('0x' || substr(hex(value), 1, 2) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN from_hex(substr(hex(value), 11)) END AS payload
FROM topic_messages
