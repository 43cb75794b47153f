-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Changes turning the account state of 2023-01-01 into that of 2024-01-01.
WITH old AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CUST_ACCOUNT_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 CUST_ACCOUNT_ID DESC NULLS LAST, PARTY_ID DESC NULLS LAST, ACCOUNT_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, CUSTOMER_TYPE DESC NULLS LAST, CUSTOMER_CLASS_CODE DESC NULLS LAST, ACCOUNT_NAME DESC NULLS LAST, CREATION_DATE DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM accounts) WHERE CUST_ACCOUNT_ID IS NOT NULL AND (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) < 1672531200000
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D'),
new AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CUST_ACCOUNT_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) DESC NULLS LAST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) DESC NULLS LAST,
                 CUST_ACCOUNT_ID DESC NULLS LAST, PARTY_ID DESC NULLS LAST, ACCOUNT_NUMBER DESC NULLS LAST, STATUS DESC NULLS LAST, CUSTOMER_TYPE DESC NULLS LAST, CUSTOMER_CLASS_CODE DESC NULLS LAST, ACCOUNT_NAME DESC NULLS LAST, CREATION_DATE DESC NULLS LAST, LAST_UPDATE_DATE DESC NULLS LAST, scn DESC NULLS LAST, op_type DESC NULLS LAST, op_ts DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM accounts) WHERE CUST_ACCOUNT_ID IS NOT NULL AND (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) < 1704067200000
) WHERE rn = 1 AND op_type IS DISTINCT FROM 'D')
SELECT CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.CUST_ACCOUNT_ID ELSE n.CUST_ACCOUNT_ID END AS CUST_ACCOUNT_ID, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.PARTY_ID ELSE n.PARTY_ID END AS PARTY_ID, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.ACCOUNT_NUMBER ELSE n.ACCOUNT_NUMBER END AS ACCOUNT_NUMBER, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.STATUS ELSE n.STATUS END AS STATUS, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.CUSTOMER_TYPE ELSE n.CUSTOMER_TYPE END AS CUSTOMER_TYPE, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.CUSTOMER_CLASS_CODE ELSE n.CUSTOMER_CLASS_CODE END AS CUSTOMER_CLASS_CODE, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.ACCOUNT_NAME ELSE n.ACCOUNT_NAME END AS ACCOUNT_NAME, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.CREATION_DATE ELSE n.CREATION_DATE END AS CREATION_DATE, CASE WHEN n.CUST_ACCOUNT_ID IS NULL THEN o.LAST_UPDATE_DATE ELSE n.LAST_UPDATE_DATE END AS LAST_UPDATE_DATE,
       CASE WHEN o.CUST_ACCOUNT_ID IS NULL THEN 'I' WHEN n.CUST_ACCOUNT_ID IS NULL THEN 'D' ELSE 'U' END AS op_type
FROM old o FULL OUTER JOIN new n ON o.CUST_ACCOUNT_ID = n.CUST_ACCOUNT_ID
WHERE o.CUST_ACCOUNT_ID IS NULL OR n.CUST_ACCOUNT_ID IS NULL OR o.CUST_ACCOUNT_ID IS DISTINCT FROM n.CUST_ACCOUNT_ID OR o.PARTY_ID IS DISTINCT FROM n.PARTY_ID OR o.ACCOUNT_NUMBER IS DISTINCT FROM n.ACCOUNT_NUMBER OR o.STATUS IS DISTINCT FROM n.STATUS OR o.CUSTOMER_TYPE IS DISTINCT FROM n.CUSTOMER_TYPE OR o.CUSTOMER_CLASS_CODE IS DISTINCT FROM n.CUSTOMER_CLASS_CODE OR o.ACCOUNT_NAME IS DISTINCT FROM n.ACCOUNT_NAME OR o.CREATION_DATE IS DISTINCT FROM n.CREATION_DATE OR o.LAST_UPDATE_DATE IS DISTINCT FROM n.LAST_UPDATE_DATE
