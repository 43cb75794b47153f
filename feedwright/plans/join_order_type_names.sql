-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Order types with their names in every language.
SELECT t.TRANSACTION_TYPE_ID, t.ATTRIBUTE4, n.LANGUAGE
FROM order_types t JOIN order_type_names n ON n.TRANSACTION_TYPE_ID = t.TRANSACTION_TYPE_ID
