-- normalize_team_keys: DuckDB statement of what the job returns; tables are views under their names.
WITH x AS (SELECT 1)
SELECT team AS raw_team, NULLIF(regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS team, count(DISTINCT seq) AS n_lines
FROM stat_feed WHERE team IS NOT NULL GROUP BY team
