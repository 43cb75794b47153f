-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Header and account records whose keys match after rounding to whole numbers.
SELECT h.HEADER_ID, h.SOLD_TO_ORG_ID, a.CUST_ACCOUNT_ID, a.PARTY_ID
FROM order_headers h JOIN accounts a ON round(h.SOLD_TO_ORG_ID) = a.CUST_ACCOUNT_ID
