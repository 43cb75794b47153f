-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Shipped lines per month and warehouse against the date first promised.
WITH living AS (SELECT LINE_ID FROM (SELECT * FROM order_lines WHERE LINE_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY LINE_ID ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
        scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) = 1) WHERE op_type IS DISTINCT FROM 'D'),
r AS (SELECT LINE_ID, ((CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END), (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END)) AS place, SCHEDULE_SHIP_DATE AS promise, ACTUAL_SHIPMENT_DATE AS shipped, SHIP_FROM_ORG_ID
      FROM order_lines SEMI JOIN living USING (LINE_ID) WHERE LINE_CATEGORY_CODE = 'ORDER'),
s AS (SELECT * FROM r WHERE shipped IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY LINE_ID ORDER BY place, shipped, SHIP_FROM_ORG_ID NULLS FIRST) = 1),
p AS (SELECT s.LINE_ID, arg_min(r.promise, (r.place, r.promise)) AS promise, count(DISTINCT r.promise) AS promises
      FROM s JOIN r ON r.LINE_ID = s.LINE_ID AND r.place < s.place WHERE r.promise IS NOT NULL GROUP BY ALL)
SELECT CAST(date_trunc('month', shipped) AS DATE) AS month, SHIP_FROM_ORG_ID, count(*) AS lines, count(p.promise) AS promised_lines,
       count(CASE WHEN shipped <= p.promise THEN 1 END) AS kept_lines, count(CASE WHEN promises > 1 THEN 1 END) AS moved_lines,
       avg(shipped - p.promise) AS mean_days_late
FROM s LEFT JOIN p ON s.LINE_ID = p.LINE_ID GROUP BY ALL
