-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Capture lag per feed and UTC day of change.
WITH e AS (SELECT "table", op_ts, current_ts, op_type, CASE WHEN LINE_ID IS NOT NULL THEN CAST(CAST(LINE_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_lines UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN HEADER_ID IS NOT NULL THEN CAST(CAST(HEADER_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_headers UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_types UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL AND LANGUAGE IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || LANGUAGE END AS key_text FROM order_type_names UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN CUST_ACCOUNT_ID IS NOT NULL THEN CAST(CUST_ACCOUNT_ID AS VARCHAR) END AS key_text FROM accounts UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN INVENTORY_ITEM_ID IS NOT NULL AND ORGANIZATION_ID IS NOT NULL THEN CAST(CAST(INVENTORY_ITEM_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || CAST(CAST(ORGANIZATION_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM item_master),
x AS (SELECT "table", (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS op, (CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END) AS cap FROM e)
SELECT "table", CAST(epoch_ms(op) AS DATE) AS day, count(*) AS records, avg(cap - op) AS mean_lag_ms,
       max(cap - op) AS max_lag_ms, count(CASE WHEN cap - op > 3600000 THEN 1 END) AS over_1h
FROM x WHERE op IS NOT NULL AND cap IS NOT NULL GROUP BY ALL
