-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Per current account with orders: order count, last order date and net amount.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'), h AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HEADER_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 HEADER_ID DESC NULLS LAST, ORDERED_DATE DESC NULLS LAST, SOLD_TO_ORG_ID DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'), a AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CUST_ACCOUNT_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 CUST_ACCOUNT_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM accounts) WHERE CUST_ACCOUNT_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
net AS (SELECT HEADER_ID, sum((CASE WHEN LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END) * ORDERED_QUANTITY * UNIT_SELLING_PRICE) AS net FROM l WHERE FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED' GROUP BY HEADER_ID),
o AS (SELECT h.HEADER_ID, h.SOLD_TO_ORG_ID, h.ORDERED_DATE, net.net FROM h LEFT JOIN net USING (HEADER_ID)
      WHERE h.FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED')
SELECT a.CUST_ACCOUNT_ID, count(*) AS orders, max(o.ORDERED_DATE) AS last_order_date,
       coalesce(sum(o.net), 0.0) AS net_amount
FROM a JOIN o ON o.SOLD_TO_ORG_ID = a.CUST_ACCOUNT_ID
GROUP BY a.CUST_ACCOUNT_ID
