-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- A name for every current order type in six languages, US name as fallback.
WITH t AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 TRANSACTION_TYPE_ID DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_types) WHERE TRANSACTION_TYPE_ID IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
n AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TRANSACTION_TYPE_ID, LANGUAGE
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 TRANSACTION_TYPE_ID DESC NULLS LAST, LANGUAGE DESC NULLS LAST, NAME DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_type_names) WHERE TRANSACTION_TYPE_ID IS NOT NULL AND LANGUAGE IS NOT NULL
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
langs AS (SELECT unnest(['US', 'F', 'D', 'ESA', 'PTB', 'ZHS']) AS LANGUAGE)
SELECT t.TRANSACTION_TYPE_ID, langs.LANGUAGE, coalesce(own.NAME, us.NAME) AS name, own.NAME IS NOT NULL AS translated
FROM t CROSS JOIN langs
LEFT JOIN n own ON own.TRANSACTION_TYPE_ID = t.TRANSACTION_TYPE_ID AND own.LANGUAGE = langs.LANGUAGE
LEFT JOIN n us ON us.TRANSACTION_TYPE_ID = t.TRANSACTION_TYPE_ID AND us.LANGUAGE = 'US'
