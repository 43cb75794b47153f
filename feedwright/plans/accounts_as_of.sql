-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Account state from changes made strictly before 2023-07-01T00:00:00Z.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CUST_ACCOUNT_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 CUST_ACCOUNT_ID DESC NULLS LAST, PARTY_ID DESC NULLS LAST, ACCOUNT_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, CUSTOMER_TYPE DESC NULLS LAST, CUSTOMER_CLASS_CODE DESC NULLS LAST, ACCOUNT_NAME DESC NULLS LAST, CREATION_DATE DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM accounts) WHERE CUST_ACCOUNT_ID IS NOT NULL AND (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) < 1688169600000
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT CUST_ACCOUNT_ID, PARTY_ID, ACCOUNT_NUMBER, STATUS, CUSTOMER_TYPE, CUSTOMER_CLASS_CODE, ACCOUNT_NAME, CREATION_DATE, LAST_UPDATE_DATE, scn FROM cur
