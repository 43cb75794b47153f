-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Distinct line records captured more than an hour after the change.
WITH r AS (SELECT DISTINCT * FROM order_lines)
SELECT LINE_ID, scn, op_type, epoch_ms((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END)) AS op_time, epoch_ms((CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END)) AS capture_time,
       (CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END) - (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) AS lag_ms
FROM r WHERE (CASE WHEN regexp_full_match(current_ts, '[0-9]+') THEN TRY_CAST(current_ts AS BIGINT) END) - (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) > 3600000
