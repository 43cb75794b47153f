-- Reference SQL (DuckDB) for the query of the same name, over the feeds as views.
-- Messages delivered more than once: same topic, key and value.
SELECT topic, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset", count(*) AS copies, max("offset") AS last_offset
FROM topic_messages WHERE value IS NOT NULL
GROUP BY topic, key, value HAVING count(*) >= 2
