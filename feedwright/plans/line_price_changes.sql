-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Consecutive line versions whose list or selling price changed.
WITH p AS (SELECT *, lag(UNIT_LIST_PRICE) OVER w AS prev_UNIT_LIST_PRICE, lag(UNIT_SELLING_PRICE) OVER w AS prev_UNIT_SELLING_PRICE, row_number() OVER w > 1 AS has_prev
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
    WINDOW w AS (PARTITION BY LINE_ID ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) NULLS FIRST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) NULLS FIRST,
                 LINE_ID ASC NULLS FIRST, HEADER_ID ASC NULLS FIRST, LINE_NUMBER ASC NULLS FIRST, ORG_ID ASC NULLS FIRST, ORDERED_ITEM ASC NULLS FIRST, INVENTORY_ITEM_ID ASC NULLS FIRST, ORDERED_QUANTITY ASC NULLS FIRST, ORDER_QUANTITY_UOM ASC NULLS FIRST, UNIT_LIST_PRICE ASC NULLS FIRST, UNIT_SELLING_PRICE ASC NULLS FIRST, LINE_CATEGORY_CODE ASC NULLS FIRST, FLOW_STATUS_CODE ASC NULLS FIRST, SHIP_FROM_ORG_ID ASC NULLS FIRST, SCHEDULE_SHIP_DATE ASC NULLS FIRST, ACTUAL_SHIPMENT_DATE ASC NULLS FIRST, CREATION_DATE ASC NULLS FIRST, LAST_UPDATE_DATE ASC NULLS FIRST, "table" ASC NULLS FIRST, scn ASC NULLS FIRST, op_type ASC NULLS FIRST, op_ts ASC NULLS FIRST, current_ts ASC NULLS FIRST, row_id ASC NULLS FIRST, username ASC NULLS FIRST))
SELECT LINE_ID, scn, prev_UNIT_LIST_PRICE AS old_list_price, UNIT_LIST_PRICE AS new_list_price,
       prev_UNIT_SELLING_PRICE AS old_selling_price, UNIT_SELLING_PRICE AS new_selling_price,
       epoch_ms((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END)) AS changed_at
FROM p WHERE has_prev AND (UNIT_LIST_PRICE IS DISTINCT FROM prev_UNIT_LIST_PRICE
                           OR UNIT_SELLING_PRICE IS DISTINCT FROM prev_UNIT_SELLING_PRICE)
