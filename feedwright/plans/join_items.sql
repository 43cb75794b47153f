-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Lines with the item they order from organisation 105.
SELECT l.LINE_ID, l.ORDERED_ITEM, i.SEGMENT1, i.DESCRIPTION
FROM order_lines l JOIN item_master i ON l.ORDERED_ITEM = i.SEGMENT1 AND i.ORGANIZATION_ID = 105
