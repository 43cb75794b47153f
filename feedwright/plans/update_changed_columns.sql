-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Business columns each header update changed against its previous version.
WITH p AS (SELECT *, lag(HEADER_ID) OVER w AS prev_HEADER_ID, lag(ORG_ID) OVER w AS prev_ORG_ID, lag(ORDER_TYPE_ID) OVER w AS prev_ORDER_TYPE_ID, lag(ORDER_NUMBER) OVER w AS prev_ORDER_NUMBER, lag(VERSION_NUMBER) OVER w AS prev_VERSION_NUMBER, lag(ORDERED_DATE) OVER w AS prev_ORDERED_DATE, lag(REQUEST_DATE) OVER w AS prev_REQUEST_DATE, lag(SOLD_TO_ORG_ID) OVER w AS prev_SOLD_TO_ORG_ID, lag(SHIP_FROM_ORG_ID) OVER w AS prev_SHIP_FROM_ORG_ID, lag(SHIP_TO_ORG_ID) OVER w AS prev_SHIP_TO_ORG_ID, lag(CUST_PO_NUMBER) OVER w AS prev_CUST_PO_NUMBER, lag(TRANSACTIONAL_CURR_CODE) OVER w AS prev_TRANSACTIONAL_CURR_CODE, lag(FLOW_STATUS_CODE) OVER w AS prev_FLOW_STATUS_CODE, lag(BOOKED_FLAG) OVER w AS prev_BOOKED_FLAG, lag(OPEN_FLAG) OVER w AS prev_OPEN_FLAG, lag(SHIPPING_INSTRUCTIONS) OVER w AS prev_SHIPPING_INSTRUCTIONS, lag(CREATION_DATE) OVER w AS prev_CREATION_DATE, lag(LAST_UPDATE_DATE) OVER w AS prev_LAST_UPDATE_DATE, row_number() OVER w > 1 AS has_prev
    FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL
    WINDOW w AS (PARTITION BY HEADER_ID ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) NULLS FIRST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) NULLS FIRST,
                 HEADER_ID ASC NULLS FIRST, ORG_ID ASC NULLS FIRST, ORDER_TYPE_ID ASC NULLS FIRST, ORDER_NUMBER ASC NULLS FIRST, VERSION_NUMBER ASC NULLS FIRST, ORDERED_DATE ASC NULLS FIRST, REQUEST_DATE ASC NULLS FIRST, SOLD_TO_ORG_ID ASC NULLS FIRST, SHIP_FROM_ORG_ID ASC NULLS FIRST, SHIP_TO_ORG_ID ASC NULLS FIRST, CUST_PO_NUMBER ASC NULLS FIRST, TRANSACTIONAL_CURR_CODE ASC NULLS FIRST, FLOW_STATUS_CODE ASC NULLS FIRST, BOOKED_FLAG ASC NULLS FIRST, OPEN_FLAG ASC NULLS FIRST, SHIPPING_INSTRUCTIONS ASC NULLS FIRST, CREATION_DATE ASC NULLS FIRST, LAST_UPDATE_DATE ASC NULLS FIRST, "table" ASC NULLS FIRST, scn ASC NULLS FIRST, op_type ASC NULLS FIRST, op_ts ASC NULLS FIRST, current_ts ASC NULLS FIRST, row_id ASC NULLS FIRST, username ASC NULLS FIRST))
SELECT HEADER_ID, scn, list_filter([CASE WHEN HEADER_ID IS DISTINCT FROM prev_HEADER_ID THEN 'HEADER_ID' END, CASE WHEN ORG_ID IS DISTINCT FROM prev_ORG_ID THEN 'ORG_ID' END, CASE WHEN ORDER_TYPE_ID IS DISTINCT FROM prev_ORDER_TYPE_ID THEN 'ORDER_TYPE_ID' END, CASE WHEN ORDER_NUMBER IS DISTINCT FROM prev_ORDER_NUMBER THEN 'ORDER_NUMBER' END, CASE WHEN VERSION_NUMBER IS DISTINCT FROM prev_VERSION_NUMBER THEN 'VERSION_NUMBER' END, CASE WHEN ORDERED_DATE IS DISTINCT FROM prev_ORDERED_DATE THEN 'ORDERED_DATE' END, CASE WHEN REQUEST_DATE IS DISTINCT FROM prev_REQUEST_DATE THEN 'REQUEST_DATE' END, CASE WHEN SOLD_TO_ORG_ID IS DISTINCT FROM prev_SOLD_TO_ORG_ID THEN 'SOLD_TO_ORG_ID' END, CASE WHEN SHIP_FROM_ORG_ID IS DISTINCT FROM prev_SHIP_FROM_ORG_ID THEN 'SHIP_FROM_ORG_ID' END, CASE WHEN SHIP_TO_ORG_ID IS DISTINCT FROM prev_SHIP_TO_ORG_ID THEN 'SHIP_TO_ORG_ID' END, CASE WHEN CUST_PO_NUMBER IS DISTINCT FROM prev_CUST_PO_NUMBER THEN 'CUST_PO_NUMBER' END, CASE WHEN TRANSACTIONAL_CURR_CODE IS DISTINCT FROM prev_TRANSACTIONAL_CURR_CODE THEN 'TRANSACTIONAL_CURR_CODE' END, CASE WHEN FLOW_STATUS_CODE IS DISTINCT FROM prev_FLOW_STATUS_CODE THEN 'FLOW_STATUS_CODE' END, CASE WHEN BOOKED_FLAG IS DISTINCT FROM prev_BOOKED_FLAG THEN 'BOOKED_FLAG' END, CASE WHEN OPEN_FLAG IS DISTINCT FROM prev_OPEN_FLAG THEN 'OPEN_FLAG' END, CASE WHEN SHIPPING_INSTRUCTIONS IS DISTINCT FROM prev_SHIPPING_INSTRUCTIONS THEN 'SHIPPING_INSTRUCTIONS' END, CASE WHEN CREATION_DATE IS DISTINCT FROM prev_CREATION_DATE THEN 'CREATION_DATE' END, CASE WHEN LAST_UPDATE_DATE IS DISTINCT FROM prev_LAST_UPDATE_DATE THEN 'LAST_UPDATE_DATE' END], lambda x: x IS NOT NULL) AS changed_columns
FROM p WHERE has_prev AND op_type = 'U'
