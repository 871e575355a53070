-- bootstrap_tables: DuckDB statement of what the job returns; tables are views under their names.
WITH stored AS (
  SELECT 'hit' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, H, HR, AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM hit_daily
  UNION ALL SELECT 'run' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, SB, CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM run_daily
  UNION ALL SELECT 'pitch1' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CASE WHEN isnan(ERA) THEN NULL ELSE ERA END AS ERA, CASE WHEN isnan(IP) THEN NULL ELSE IP END AS IP, CASE WHEN isnan(WHIP) THEN NULL ELSE WHIP END AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM pitch1_daily
  UNION ALL SELECT 'pitch2' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, QS, SV, HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM pitch2_daily
  UNION ALL SELECT 'def' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, E, CASE WHEN isnan(FPCT) THEN NULL ELSE FPCT END AS FPCT, A FROM def_daily
)
SELECT table_name, team, date, H, HR, AB, SB, CS, ERA, IP, WHIP, QS, SV, HLD, E, FPCT, A FROM stored
