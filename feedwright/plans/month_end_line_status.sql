-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Order lines per fulfilment status, as they stood at the end of every month.
WITH r AS (SELECT *, (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) AS s, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS t FROM order_lines),
m AS (SELECT unnest(generate_series(date_trunc('month', epoch_ms(min(t))), epoch_ms(max(t)), INTERVAL 1 MONTH)) AS month FROM r),
w AS (SELECT month, r.*, row_number() OVER (PARTITION BY month, LINE_ID ORDER BY s DESC NULLS LAST, t DESC,
             ORDERED_QUANTITY DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, op_type DESC NULLS LAST) AS n
      FROM m JOIN r ON epoch_ms(t) < month + INTERVAL 1 MONTH WHERE LINE_ID IS NOT NULL)
SELECT CAST(month AS DATE) AS month, FLOW_STATUS_CODE, count(*) AS lines, coalesce(sum(ORDERED_QUANTITY), 0) AS quantity
FROM w WHERE n = 1 AND op_type IS DISTINCT FROM 'D' GROUP BY ALL
