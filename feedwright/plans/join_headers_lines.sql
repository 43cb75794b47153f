-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Every header record with every line record of its order.
SELECT h.HEADER_ID, h.ORDER_TYPE_ID, h.SHIP_FROM_ORG_ID, h.SOLD_TO_ORG_ID, h.ORDERED_DATE,
       l.CREATION_DATE, l.LAST_UPDATE_DATE, l.LINE_CATEGORY_CODE, l.UNIT_LIST_PRICE, l.ORDERED_QUANTITY, l.ORDERED_ITEM
FROM order_headers h JOIN order_lines l ON l.HEADER_ID = h.HEADER_ID
