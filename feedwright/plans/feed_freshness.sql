-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Per feed: size, distinct records, keys, latest change and capture, deletes.
SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_records,
           count(DISTINCT CASE WHEN LINE_ID IS NOT NULL THEN CAST(CAST(LINE_ID AS DECIMAL(38,0)) AS VARCHAR) END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE op_type = 'D') AS deletes
    FROM order_lines GROUP BY "table" UNION ALL
    SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_records,
           count(DISTINCT CASE WHEN HEADER_ID IS NOT NULL THEN CAST(CAST(HEADER_ID AS DECIMAL(38,0)) AS VARCHAR) END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) WHERE op_type = 'D') AS deletes
    FROM order_headers GROUP BY "table" UNION ALL
    SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_types)) AS distinct_records,
           count(DISTINCT CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM order_types) WHERE op_type = 'D') AS deletes
    FROM order_types GROUP BY "table" UNION ALL
    SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_type_names)) AS distinct_records,
           count(DISTINCT CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL AND LANGUAGE IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || LANGUAGE END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM order_type_names) WHERE op_type = 'D') AS deletes
    FROM order_type_names GROUP BY "table" UNION ALL
    SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS distinct_records,
           count(DISTINCT CASE WHEN CUST_ACCOUNT_ID IS NOT NULL THEN CAST(CUST_ACCOUNT_ID AS VARCHAR) END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts) WHERE op_type = 'D') AS deletes
    FROM accounts GROUP BY "table" UNION ALL
    SELECT "table", count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM item_master)) AS distinct_records,
           count(DISTINCT CASE WHEN INVENTORY_ITEM_ID IS NOT NULL AND ORGANIZATION_ID IS NOT NULL THEN CAST(CAST(INVENTORY_ITEM_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || CAST(CAST(ORGANIZATION_ID AS DECIMAL(38,0)) AS VARCHAR) END) AS keys,
           epoch_ms(max((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END))) AS last_change, epoch_ms(max((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END))) AS last_capture,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM item_master) WHERE op_type = 'D') AS deletes
    FROM item_master GROUP BY "table"
