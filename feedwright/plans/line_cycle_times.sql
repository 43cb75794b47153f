-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Hours from each line's first change record to its first closed record.
WITH r AS (SELECT LINE_ID, FLOW_STATUS_CODE, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS t FROM order_lines WHERE LINE_ID IS NOT NULL),
a AS (SELECT LINE_ID, min(t) AS s, min(CASE WHEN FLOW_STATUS_CODE = 'CLOSED' THEN t END) AS c
      FROM r WHERE t IS NOT NULL GROUP BY LINE_ID)
SELECT LINE_ID, epoch_ms(s) AS started_at, epoch_ms(c) AS closed_at, (c - s) / 3600000.0 AS cycle_hours
FROM a WHERE c IS NOT NULL
