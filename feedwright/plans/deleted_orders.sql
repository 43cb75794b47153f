-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Orders whose newest header record is a delete, with their remaining current lines.
WITH w AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY HEADER_ID
            ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST, HEADER_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM order_headers) WHERE HEADER_ID IS NOT NULL) WHERE rn = 1),
lines AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LINE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 LINE_ID DESC NULLS LAST, HEADER_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_lines) WHERE LINE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT w.HEADER_ID, epoch_ms((CASE WHEN regexp_full_match(w.op_ts, '[0-9]+') THEN TRY_CAST(w.op_ts AS BIGINT) END)) AS deleted_at,
       (SELECT count(*) FROM lines l WHERE l.HEADER_ID = w.HEADER_ID) AS live_lines
FROM w WHERE w.op_type = 'D'
