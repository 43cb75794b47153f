-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Each distinct change record of the order-line feed once.
SELECT DISTINCT * FROM order_lines
