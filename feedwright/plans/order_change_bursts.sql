-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Sessions of each order's line changes split by quiet gaps longer than 30 minutes.
WITH r AS (SELECT HEADER_ID, LINE_ID, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS t FROM (SELECT DISTINCT * FROM order_lines)
           WHERE HEADER_ID IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY HEADER_ID ORDER BY t) > 1800000 THEN 1 ELSE 0 END AS brk
      FROM r WHERE t IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY HEADER_ID ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT HEADER_ID, epoch_ms(min(t)) AS session_start, epoch_ms(max(t)) AS session_end,
       count(*) AS changes, count(DISTINCT LINE_ID) AS lines
FROM s GROUP BY HEADER_ID, sid
