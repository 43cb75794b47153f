-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Per item: quantity ordered, quantity returned and their ratio.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, ORDERED_ITEM DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
s AS (SELECT ORDERED_ITEM,
             coalesce(sum(CASE WHEN LINE_CATEGORY_CODE = 'ORDER' THEN ORDERED_QUANTITY END), 0.0) AS ordered_qty,
             coalesce(sum(CASE WHEN LINE_CATEGORY_CODE = 'RETURN' THEN ORDERED_QUANTITY END), 0.0) AS returned_qty
      FROM l WHERE FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED' AND ORDERED_ITEM IS NOT NULL
      GROUP BY ORDERED_ITEM)
SELECT *, CASE WHEN ordered_qty <> 0 THEN returned_qty / ordered_qty END AS return_rate FROM s
