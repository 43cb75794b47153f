-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Line records captured after a record of the same line with a greater scn.
WITH r AS (SELECT DISTINCT * FROM order_lines
           WHERE regexp_full_match(scn, '[0-9]+') AND regexp_full_match(current_ts, '[0-9]+')
             AND LINE_ID IS NOT NULL)
SELECT a.LINE_ID, a.scn, a.current_ts, arg_max(b.scn, CAST(b.scn AS DECIMAL(38,0))) AS newer_scn
FROM r a JOIN r b ON a.LINE_ID = b.LINE_ID
     AND CAST(b.scn AS DECIMAL(38,0)) > CAST(a.scn AS DECIMAL(38,0))
     AND CAST(b.current_ts AS BIGINT) < CAST(a.current_ts AS BIGINT)
GROUP BY ALL
