-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Order intake per month, as known at the month's end and as known now.
WITH r AS (SELECT LINE_ID, (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) AS s, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS t, date_trunc('month', CREATION_DATE) AS created, FLOW_STATUS_CODE AS status, (CASE WHEN LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END) * ORDERED_QUANTITY * UNIT_SELLING_PRICE AS amount, op_type,
             epoch_ms(CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END) AS captured
           FROM order_lines WHERE LINE_ID IS NOT NULL),
m AS (SELECT DISTINCT created AS month FROM r WHERE created IS NOT NULL),
a AS (SELECT month, LINE_ID, amount FROM (
        SELECT * FROM m JOIN r ON captured < month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month, LINE_ID ORDER BY s DESC NULLS LAST, t DESC NULLS LAST, created DESC NULLS LAST,
                                   status DESC NULLS LAST, amount DESC NULLS LAST, op_type DESC NULLS LAST) = 1)
      WHERE created = month AND status IS DISTINCT FROM 'CANCELLED' AND op_type IS DISTINCT FROM 'D'),
b AS (SELECT created AS month, LINE_ID, amount FROM (
        SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY LINE_ID ORDER BY s DESC NULLS LAST, t DESC NULLS LAST, created DESC NULLS LAST,
                                   status DESC NULLS LAST, amount DESC NULLS LAST, op_type DESC NULLS LAST) = 1)
      WHERE created IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' AND op_type IS DISTINCT FROM 'D')
SELECT CAST(coalesce(a.month, b.month) AS DATE) AS month, count(a.LINE_ID) AS reported_lines, coalesce(sum(a.amount), 0) AS reported_amount,
       count(b.LINE_ID) AS latest_lines, coalesce(sum(b.amount), 0) AS latest_amount,
       count(CASE WHEN a.LINE_ID IS NULL OR b.LINE_ID IS NULL OR a.amount IS DISTINCT FROM b.amount THEN 1 END) AS revised_lines
FROM a FULL JOIN b ON a.month = b.month AND a.LINE_ID = b.LINE_ID GROUP BY ALL
