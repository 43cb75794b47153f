-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Six columns of every header record.
SELECT HEADER_ID, ORDER_TYPE_ID, SHIP_FROM_ORG_ID, SOLD_TO_ORG_ID, ORDERED_DATE, FLOW_STATUS_CODE FROM order_headers
