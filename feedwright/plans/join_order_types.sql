-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Headers with the attributes of their order type.
SELECT h.HEADER_ID, h.ORDER_TYPE_ID, h.SHIP_FROM_ORG_ID, h.SOLD_TO_ORG_ID, h.ORDERED_DATE, t.TRANSACTION_TYPE_ID, t.ATTRIBUTE4, t.ATTRIBUTE6
FROM order_headers h JOIN order_types t ON h.ORDER_TYPE_ID = t.TRANSACTION_TYPE_ID
