-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- One validity interval per non-delete line version; the next greater version closes it.
WITH r AS (SELECT DISTINCT *, (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) AS s, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS t FROM order_lines WHERE LINE_ID IS NOT NULL),
v AS (SELECT LINE_ID AS id, s AS vs, t AS vt, lead(t) OVER (PARTITION BY LINE_ID ORDER BY s NULLS FIRST, t NULLS FIRST) AS next_ms
      FROM (SELECT DISTINCT LINE_ID, s, t FROM r))
SELECT LINE_ID, HEADER_ID, LINE_NUMBER, ORG_ID, ORDERED_ITEM, INVENTORY_ITEM_ID, ORDERED_QUANTITY, ORDER_QUANTITY_UOM, UNIT_LIST_PRICE, UNIT_SELLING_PRICE, LINE_CATEGORY_CODE, FLOW_STATUS_CODE, SHIP_FROM_ORG_ID, SCHEDULE_SHIP_DATE, ACTUAL_SHIPMENT_DATE, CREATION_DATE, LAST_UPDATE_DATE, scn,
       epoch_ms(t) AS valid_from, epoch_ms(next_ms) AS valid_to, next_ms IS NULL AS is_current
FROM r JOIN v ON id = LINE_ID AND vs IS NOT DISTINCT FROM s AND vt IS NOT DISTINCT FROM t
WHERE op_type IS DISTINCT FROM 'D'
