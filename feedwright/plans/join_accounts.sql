-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Headers with their customer account by exact id value.
SELECT h.HEADER_ID, h.SOLD_TO_ORG_ID, a.CUST_ACCOUNT_ID, a.PARTY_ID
FROM order_headers h JOIN accounts a ON h.SOLD_TO_ORG_ID = a.CUST_ACCOUNT_ID
