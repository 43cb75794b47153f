-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Pairs of items ordered together in at least three current orders.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, ORDERED_ITEM DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
b AS (SELECT DISTINCT HEADER_ID, ORDERED_ITEM FROM l
      WHERE LINE_CATEGORY_CODE = 'ORDER' AND FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED'
        AND ORDERED_ITEM IS NOT NULL AND HEADER_ID IS NOT NULL)
SELECT x.ORDERED_ITEM AS item_a, y.ORDERED_ITEM AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.HEADER_ID = y.HEADER_ID AND x.ORDERED_ITEM COLLATE C < y.ORDERED_ITEM COLLATE C
GROUP BY ALL HAVING count(*) >= 3
