-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Top ten accounts by net closed sales per month of the order date.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'), h AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HEADER_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 HEADER_ID DESC NULLS LAST, ORDERED_DATE DESC NULLS LAST, SOLD_TO_ORG_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
s AS (SELECT CAST(date_trunc('month', h.ORDERED_DATE) AS DATE) AS month, h.SOLD_TO_ORG_ID,
             sum((CASE WHEN l.LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END) * l.ORDERED_QUANTITY * l.UNIT_SELLING_PRICE) AS net_amount
      FROM l JOIN h ON l.HEADER_ID = h.HEADER_ID
      WHERE l.FLOW_STATUS_CODE = 'CLOSED' AND h.ORDERED_DATE IS NOT NULL AND h.SOLD_TO_ORG_ID IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_amount DESC NULLS LAST, SOLD_TO_ORG_ID) AS rank FROM s)
SELECT month, CAST(rank AS INTEGER) AS rank, SOLD_TO_ORG_ID, net_amount FROM r WHERE rank <= 10
