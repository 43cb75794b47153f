-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Hours far above the previous week's volume per feed.
WITH e AS (SELECT "table", op_ts, current_ts, op_type, CASE WHEN LINE_ID IS NOT NULL THEN CAST(CAST(LINE_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_lines UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN HEADER_ID IS NOT NULL THEN CAST(CAST(HEADER_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_headers UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM order_types UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN TRANSACTION_TYPE_ID IS NOT NULL AND LANGUAGE IS NOT NULL THEN CAST(CAST(TRANSACTION_TYPE_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || LANGUAGE END AS key_text FROM order_type_names UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN CUST_ACCOUNT_ID IS NOT NULL THEN CAST(CUST_ACCOUNT_ID AS VARCHAR) END AS key_text FROM accounts UNION ALL
    SELECT "table", op_ts, current_ts, op_type, CASE WHEN INVENTORY_ITEM_ID IS NOT NULL AND ORGANIZATION_ID IS NOT NULL THEN CAST(CAST(INVENTORY_ITEM_ID AS DECIMAL(38,0)) AS VARCHAR) || '|' || CAST(CAST(ORGANIZATION_ID AS DECIMAL(38,0)) AS VARCHAR) END AS key_text FROM item_master),
h AS (SELECT "table", (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) // 3600000 AS hr, count(*) AS records FROM e
      WHERE (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) IS NOT NULL GROUP BY ALL),
span AS (SELECT "table", min(hr) AS lo, max(hr) AS hi FROM h GROUP BY ALL),
grid AS (SELECT "table", unnest(range(lo, hi + 1)) AS hr FROM span),
f AS (SELECT g."table", g.hr, coalesce(h.records, 0) AS records FROM grid g LEFT JOIN h USING ("table", hr)),
s AS (SELECT *, row_number() OVER w AS i,
             avg(records) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS baseline_mean,
             stddev_pop(records) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS baseline_std
      FROM f WINDOW w AS (PARTITION BY "table" ORDER BY hr))
SELECT "table", epoch_ms(hr * 3600000) AS hour, records, baseline_mean, baseline_std
FROM s WHERE i > 168 AND records > baseline_mean + 3 * baseline_std AND records >= 10
