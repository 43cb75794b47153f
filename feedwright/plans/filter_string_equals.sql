-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Order-type names in language US.
SELECT TRANSACTION_TYPE_ID, LANGUAGE, NAME FROM order_type_names WHERE LANGUAGE = 'US'
