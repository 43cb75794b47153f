-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Closed lines since 2022-01-01 without their status column.
SELECT CREATION_DATE, LAST_UPDATE_DATE, LINE_CATEGORY_CODE, UNIT_LIST_PRICE, ORDERED_QUANTITY, ORDERED_ITEM, HEADER_ID
FROM order_lines WHERE FLOW_STATUS_CODE = 'CLOSED' AND LAST_UPDATE_DATE >= DATE '2022-01-01'
