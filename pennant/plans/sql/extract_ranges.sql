-- extract_ranges: DuckDB statement of what the job returns; tables are views under their names.
WITH t AS (SELECT * FROM (VALUES ('hit'), ('run'), ('pitch1'), ('pitch2'), ('def')) v(table_name)),
m AS (SELECT table_name, CASE WHEN schema_version = '2025-09-v2' THEN high_watermark END AS mark FROM watermarks),
r AS (
  SELECT t.table_name, DATE '2025-10-05' - INTERVAL 3 DAY AS floor_ts, m.mark FROM t LEFT JOIN m USING (table_name)
)
SELECT table_name,
       CAST(CASE WHEN mark IS NULL THEN floor_ts ELSE greatest(floor_ts, mark + INTERVAL 1 DAY) END AS DATE) AS start,
       DATE '2025-10-05' AS "end",
       CAST(CASE WHEN mark IS NULL THEN floor_ts ELSE greatest(floor_ts, mark + INTERVAL 1 DAY) END AS DATE) <= DATE '2025-10-05' AS due,
       CAST(CASE WHEN mark IS NULL THEN NULL ELSE greatest(CAST(floor_ts AS DATE) - CAST(mark + INTERVAL 1 DAY AS DATE), 0) END AS INTEGER) AS skipped_days
FROM r
