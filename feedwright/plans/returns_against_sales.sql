-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Every returned line against the sale it refers to.
WITH l AS (SELECT * FROM (SELECT * FROM order_lines WHERE LINE_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY LINE_ID ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
        ORDERED_ITEM DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) = 1) WHERE op_type IS DISTINCT FROM 'D'),
f AS (SELECT * FROM (SELECT * FROM return_references WHERE RETURN_LINE_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY RETURN_LINE_ID ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
        REFERENCE_LINE_ID DESC NULLS LAST, RETURN_REASON_CODE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) = 1) WHERE op_type IS DISTINCT FROM 'D'),
r AS (SELECT l.*, REFERENCE_LINE_ID AS sale_line_id, RETURN_REASON_CODE FROM l LEFT JOIN f ON l.LINE_ID = f.RETURN_LINE_ID
      WHERE LINE_CATEGORY_CODE = 'RETURN' AND FLOW_STATUS_CODE IS DISTINCT FROM 'CANCELLED'),
t AS (SELECT *, CASE WHEN sale_line_id IS NOT NULL THEN coalesce(sum(ORDERED_QUANTITY) OVER (PARTITION BY sale_line_id), 0) END AS returned_quantity FROM r)
SELECT t.LINE_ID, sale_line_id, t.RETURN_REASON_CODE, s.ORDERED_QUANTITY AS sold_quantity, returned_quantity,
       CASE WHEN sale_line_id IS NULL THEN 'no reference' WHEN s.LINE_ID IS NULL THEN 'no sale'
            WHEN t.ORDERED_ITEM <> s.ORDERED_ITEM THEN 'other item'
            WHEN returned_quantity > s.ORDERED_QUANTITY + 0.000001 THEN 'over quantity'
            WHEN t.UNIT_SELLING_PRICE > s.UNIT_SELLING_PRICE THEN 'over price' ELSE 'ok' END AS finding
FROM t LEFT JOIN l s ON s.LINE_ID = sale_line_id AND s.LINE_CATEGORY_CODE = 'ORDER'
