-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Booked or awaiting-shipment current lines per shipping organisation and ship week.
WITH l AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, SHIP_FROM_ORG_ID DESC NULLS LAST, SCHEDULE_SHIP_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT SHIP_FROM_ORG_ID, CAST(date_trunc('week', SCHEDULE_SHIP_DATE) AS DATE) AS week, count(*) AS lines,
       coalesce(sum(ORDERED_QUANTITY), 0.0) AS quantity,
       coalesce(sum(ORDERED_QUANTITY * UNIT_SELLING_PRICE), 0.0) AS value
FROM l WHERE FLOW_STATUS_CODE IN ('BOOKED', 'AWAITING_SHIPPING')
GROUP BY ALL
