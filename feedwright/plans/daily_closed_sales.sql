-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Closed current lines per day of last update and shipping organisation.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, SHIP_FROM_ORG_ID DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT LAST_UPDATE_DATE AS day, SHIP_FROM_ORG_ID, count(*) AS lines,
       coalesce(sum((CASE WHEN LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END) * ORDERED_QUANTITY), 0.0) AS quantity,
       coalesce(sum((CASE WHEN LINE_CATEGORY_CODE = 'RETURN' THEN -1 ELSE 1 END) * ORDERED_QUANTITY * UNIT_SELLING_PRICE), 0.0) AS net_amount
FROM l WHERE FLOW_STATUS_CODE = 'CLOSED'
GROUP BY ALL
