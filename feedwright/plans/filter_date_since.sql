-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Line records last updated on or after 2022-01-01.
SELECT LINE_ID, CREATION_DATE, LAST_UPDATE_DATE, LINE_CATEGORY_CODE, UNIT_LIST_PRICE, ORDERED_QUANTITY, ORDERED_ITEM, HEADER_ID
FROM order_lines WHERE LAST_UPDATE_DATE >= DATE '2022-01-01'
