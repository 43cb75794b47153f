-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Per current order: current lines, open lines and net amount of non-cancelled lines.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'), h AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HEADER_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 HEADER_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT h.HEADER_ID, count(l.LINE_ID) AS lines,
       count(CASE WHEN l.LINE_ID IS NOT NULL AND l.FLOW_STATUS_CODE IS DISTINCT FROM 'CLOSED'
                   AND l.FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED' THEN 1 END) AS open_lines,
       coalesce(sum(CASE WHEN l.FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED'
                         THEN (CASE WHEN l.LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END)
                              * l.ORDERED_QUANTITY * l.UNIT_SELLING_PRICE END), 0.0) AS net_amount
FROM h LEFT JOIN l ON l.HEADER_ID = h.HEADER_ID
GROUP BY h.HEADER_ID
