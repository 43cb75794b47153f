-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- One validity interval per non-delete account version; the next version closes it.
WITH r AS (SELECT DISTINCT * FROM accounts WHERE CUST_ACCOUNT_ID IS NOT NULL),
o AS (
    SELECT *, lead((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END)) OVER (PARTITION BY CUST_ACCOUNT_ID
        ORDER BY (CASE WHEN regexp_full_match(scn, '[0-9]+') THEN TRY_CAST(scn AS DECIMAL(38,0)) END) NULLS FIRST, (CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END) NULLS FIRST, CUST_ACCOUNT_ID ASC NULLS FIRST, PARTY_ID ASC NULLS FIRST, ACCOUNT_NUMBER ASC NULLS FIRST, STATUS ASC NULLS FIRST, CUSTOMER_TYPE ASC NULLS FIRST, CUSTOMER_CLASS_CODE ASC NULLS FIRST, ACCOUNT_NAME ASC NULLS FIRST, CREATION_DATE ASC NULLS FIRST, LAST_UPDATE_DATE ASC NULLS FIRST, "table" ASC NULLS FIRST, scn ASC NULLS FIRST, op_type ASC NULLS FIRST, op_ts ASC NULLS FIRST, current_ts ASC NULLS FIRST, row_id ASC NULLS FIRST, username ASC NULLS FIRST) AS next_ms
    FROM r)
SELECT CUST_ACCOUNT_ID, PARTY_ID, ACCOUNT_NUMBER, STATUS, CUSTOMER_TYPE, CUSTOMER_CLASS_CODE, ACCOUNT_NAME, CREATION_DATE, LAST_UPDATE_DATE, scn, epoch_ms((CASE WHEN regexp_full_match(op_ts, '[0-9]+') THEN TRY_CAST(op_ts AS BIGINT) END)) AS valid_from, epoch_ms(next_ms) AS valid_to,
       next_ms IS NULL AS is_current
FROM o WHERE op_type IS DISTINCT FROM 'D'
