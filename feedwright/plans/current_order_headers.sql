-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Newest version per order header; deleted orders dropped.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HEADER_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 HEADER_ID DESC NULLS LAST, ORG_ID DESC NULLS LAST, ORDER_TYPE_ID DESC NULLS LAST, ORDER_NUMBER DESC NULLS LAST, VERSION_NUMBER DESC NULLS LAST, ORDERED_DATE DESC NULLS LAST, REQUEST_DATE DESC NULLS LAST, SOLD_TO_ORG_ID DESC NULLS LAST, SHIP_FROM_ORG_ID DESC NULLS LAST, SHIP_TO_ORG_ID DESC NULLS LAST, CUST_PO_NUMBER DESC NULLS LAST, TRANSACTIONAL_CURR_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, BOOKED_FLAG DESC NULLS LAST, OPEN_FLAG DESC NULLS LAST, SHIPPING_INSTRUCTIONS DESC NULLS LAST, CREATION_DATE DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT HEADER_ID, ORG_ID, ORDER_TYPE_ID, ORDER_NUMBER, VERSION_NUMBER, ORDERED_DATE, REQUEST_DATE, SOLD_TO_ORG_ID, SHIP_FROM_ORG_ID, SHIP_TO_ORG_ID, CUST_PO_NUMBER, TRANSACTIONAL_CURR_CODE, FLOW_STATUS_CODE, BOOKED_FLAG, OPEN_FLAG, SHIPPING_INSTRUCTIONS, CREATION_DATE, LAST_UPDATE_DATE, scn, op_ts FROM cur
