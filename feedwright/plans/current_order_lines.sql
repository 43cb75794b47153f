-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Newest version per order line; deleted lines dropped.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, LINE_NUMBER DESC NULLS LAST, ORG_ID DESC NULLS LAST, ORDERED_ITEM DESC NULLS LAST, INVENTORY_ITEM_ID DESC NULLS LAST, ORDERED_QUANTITY DESC NULLS LAST, ORDER_QUANTITY_UOM DESC NULLS LAST, UNIT_LIST_PRICE DESC NULLS LAST, UNIT_SELLING_PRICE DESC NULLS LAST, LINE_CATEGORY_CODE DESC NULLS LAST, FLOW_STATUS_CODE DESC NULLS LAST, SHIP_FROM_ORG_ID DESC NULLS LAST, SCHEDULE_SHIP_DATE DESC NULLS LAST, ACTUAL_SHIPMENT_DATE DESC NULLS LAST, CREATION_DATE DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT LINE_ID, HEADER_ID, LINE_NUMBER, ORG_ID, ORDERED_ITEM, INVENTORY_ITEM_ID, ORDERED_QUANTITY, ORDER_QUANTITY_UOM, UNIT_LIST_PRICE, UNIT_SELLING_PRICE, LINE_CATEGORY_CODE, FLOW_STATUS_CODE, SHIP_FROM_ORG_ID, SCHEDULE_SHIP_DATE, ACTUAL_SHIPMENT_DATE, CREATION_DATE, LAST_UPDATE_DATE, scn, op_ts FROM cur
