-- duplicate_delivery_report: DuckDB statement of what the job returns; tables are views under their names.
WITH x AS (SELECT 1)
SELECT batch_id, count(*) AS lines, count(DISTINCT seq) AS distinct_lines, count(*) - count(DISTINCT seq) AS copies
FROM stat_feed GROUP BY batch_id HAVING count(*) > count(DISTINCT seq)
