-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Per feed, the ten keys with the most distinct change records.
WITH k AS (SELECT "table", CAST(CAST(LINE_ID AS DECIMAL(38,0)) AS VARCHAR) AS key_text FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL UNION ALL
    SELECT "table", CAST(CAST(HEADER_ID AS DECIMAL(38,0)) AS VARCHAR) AS key_text FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL UNION ALL
    SELECT "table", CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) AS key_text FROM (SELECT DISTINCT * FROM order_types) WHERE TRANSACTION_TYPE_ID IS NOT NULL UNION ALL
    SELECT "table", CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || LANGUAGE AS key_text FROM (SELECT DISTINCT * FROM order_type_names) WHERE TRANSACTION_TYPE_ID IS NOT NULL AND LANGUAGE IS NOT NULL UNION ALL
    SELECT "table", CAST(CUST_ACCOUNT_ID AS VARCHAR) AS key_text FROM (SELECT DISTINCT * FROM accounts) WHERE CUST_ACCOUNT_ID IS NOT NULL UNION ALL
    SELECT "table", CAST(CAST(INVENTORY_ITEM_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || CAST(CAST(ORGANIZATION_ID AS DECIMAL(38,0)) AS VARCHAR) AS key_text FROM (SELECT DISTINCT * FROM item_master) WHERE INVENTORY_ITEM_ID IS NOT NULL AND ORGANIZATION_ID IS NOT NULL),
c AS (SELECT "table", key_text, count(*) AS changes FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "table" ORDER BY changes DESC, key_text COLLATE C) AS rank FROM c)
SELECT "table", CAST(rank AS INTEGER) AS rank, key_text, changes FROM r WHERE rank <= 10
