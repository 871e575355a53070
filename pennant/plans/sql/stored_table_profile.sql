-- stored_table_profile: DuckDB statement of what the job returns; tables are views under their names.
WITH x AS (SELECT 1)
SELECT 'hit' AS table_name, count(*) AS rows,
       count(DISTINCT NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS teams, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), date FROM hit_daily)) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT team, date, H, HR, AB FROM hit_daily)) AS copy_rows
FROM hit_daily
UNION ALL
SELECT 'run' AS table_name, count(*) AS rows,
       count(DISTINCT NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS teams, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), date FROM run_daily)) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT team, date, SB, CS FROM run_daily)) AS copy_rows
FROM run_daily
UNION ALL
SELECT 'pitch1' AS table_name, count(*) AS rows,
       count(DISTINCT NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS teams, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), date FROM pitch1_daily)) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT team, date, ERA, IP, WHIP FROM pitch1_daily)) AS copy_rows
FROM pitch1_daily
UNION ALL
SELECT 'pitch2' AS table_name, count(*) AS rows,
       count(DISTINCT NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS teams, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), date FROM pitch2_daily)) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT team, date, QS, SV, HLD FROM pitch2_daily)) AS copy_rows
FROM pitch2_daily
UNION ALL
SELECT 'def' AS table_name, count(*) AS rows,
       count(DISTINCT NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS teams, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), date FROM def_daily)) AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT team, date, E, FPCT, A FROM def_daily)) AS copy_rows
FROM def_daily
