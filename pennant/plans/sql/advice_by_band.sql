-- advice_by_band: DuckDB statement of what the job returns; tables are views under their names.
WITH stored AS (
  SELECT 'hit' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, H, HR, AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM hit_daily WHERE regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  UNION ALL SELECT 'run' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, SB, CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM run_daily WHERE regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  UNION ALL SELECT 'pitch1' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CASE WHEN isnan(ERA) THEN NULL ELSE ERA END AS ERA, CASE WHEN isnan(IP) THEN NULL ELSE IP END AS IP, CASE WHEN isnan(WHIP) THEN NULL ELSE WHIP END AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM pitch1_daily WHERE regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  UNION ALL SELECT 'pitch2' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, QS, SV, HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM pitch2_daily WHERE regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  UNION ALL SELECT 'def' AS table_name, regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, date, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, E, CASE WHEN isnan(FPCT) THEN NULL ELSE FPCT END AS FPCT, A FROM def_daily WHERE regexp_replace(team, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
cur AS (
  SELECT * FROM stored
  QUALIFY row_number() OVER (PARTITION BY table_name, team
                             ORDER BY date IS NOT NULL DESC, date DESC, H DESC NULLS LAST, HR DESC NULLS LAST, AB DESC NULLS LAST, SB DESC NULLS LAST, CS DESC NULLS LAST, ERA DESC NULLS LAST, IP DESC NULLS LAST, WHIP DESC NULLS LAST, QS DESC NULLS LAST, SV DESC NULLS LAST, HLD DESC NULLS LAST, E DESC NULLS LAST, FPCT DESC NULLS LAST, A DESC NULLS LAST) = 1
),
cat AS (
  SELECT 'batting' AS category, team, H, HR, AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM (SELECT team, H, HR, AB FROM cur WHERE table_name = 'hit') s
  UNION ALL SELECT 'pitching' AS category, team, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, ERA, IP, WHIP, QS, SV, HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM (SELECT team, ERA, IP, WHIP FROM cur WHERE table_name = 'pitch1') a FULL OUTER JOIN (SELECT team, QS, SV, HLD FROM cur WHERE table_name = 'pitch2') b USING (team)
  UNION ALL SELECT 'defense' AS category, team, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, CAST(NULL AS BIGINT) AS SB, CAST(NULL AS BIGINT) AS CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, E, FPCT, A FROM (SELECT team, E, FPCT, A FROM cur WHERE table_name = 'def') s
  UNION ALL SELECT 'running' AS category, team, CAST(NULL AS BIGINT) AS H, CAST(NULL AS BIGINT) AS HR, CAST(NULL AS BIGINT) AS AB, SB, CS, CAST(NULL AS DOUBLE) AS ERA, CAST(NULL AS DOUBLE) AS IP, CAST(NULL AS DOUBLE) AS WHIP, CAST(NULL AS BIGINT) AS QS, CAST(NULL AS BIGINT) AS SV, CAST(NULL AS BIGINT) AS HLD, CAST(NULL AS BIGINT) AS E, CAST(NULL AS DOUBLE) AS FPCT, CAST(NULL AS BIGINT) AS A FROM (SELECT team, SB, CS FROM cur WHERE table_name = 'run') s
),
hasrows AS (SELECT DISTINCT table_name FROM cur),
catmetric AS (SELECT * FROM (VALUES ('batting', 'H', 'hit'), ('batting', 'HR', 'hit'), ('batting', 'AB', 'hit'), ('pitching', 'ERA', 'pitch1'), ('pitching', 'IP', 'pitch1'), ('pitching', 'WHIP', 'pitch1'), ('pitching', 'QS', 'pitch2'), ('pitching', 'SV', 'pitch2'), ('pitching', 'HLD', 'pitch2'), ('defense', 'E', 'def'), ('defense', 'FPCT', 'def'), ('defense', 'A', 'def'), ('running', 'SB', 'run'), ('running', 'CS', 'run')) v(category, metric, src)),
vals AS (
  SELECT c.category, c.team, cm.metric, CASE cm.metric WHEN 'H' THEN CAST(c.H AS DOUBLE) WHEN 'HR' THEN CAST(c.HR AS DOUBLE) WHEN 'AB' THEN CAST(c.AB AS DOUBLE) WHEN 'SB' THEN CAST(c.SB AS DOUBLE) WHEN 'CS' THEN CAST(c.CS AS DOUBLE) WHEN 'ERA' THEN CAST(c.ERA AS DOUBLE) WHEN 'IP' THEN CAST(c.IP AS DOUBLE) WHEN 'WHIP' THEN CAST(c.WHIP AS DOUBLE) WHEN 'QS' THEN CAST(c.QS AS DOUBLE) WHEN 'SV' THEN CAST(c.SV AS DOUBLE) WHEN 'HLD' THEN CAST(c.HLD AS DOUBLE) WHEN 'E' THEN CAST(c.E AS DOUBLE) WHEN 'FPCT' THEN CAST(c.FPCT AS DOUBLE) WHEN 'A' THEN CAST(c.A AS DOUBLE) END AS value
  FROM cat c JOIN catmetric cm ON cm.category = c.category
  JOIN hasrows h ON h.table_name = cm.src
),
stats AS (
  SELECT category, metric, min(value) AS lo, max(value) AS hi, count(value) AS n
  FROM vals GROUP BY ALL
),
fm AS (SELECT DISTINCT ON (category, area, metric_pos) * FROM feature_map),
scaled AS (
  SELECT v.*, CASE WHEN s.n = 0 OR s.lo = s.hi THEN 0.5 ELSE (v.value - s.lo) / (s.hi - s.lo) END AS s0
  FROM vals v JOIN stats s USING (category, metric)
),
areas AS (SELECT DISTINCT category, area, area_pos FROM fm),
teams AS (SELECT DISTINCT category, team FROM cat),
area_metric AS (
  SELECT f.category, sc.team, f.area, f.area_pos, f.metric, f.metric_pos,
         CASE WHEN f.inverse THEN 1 - sc.s0 ELSE sc.s0 END AS scaled
  FROM fm f JOIN scaled sc ON sc.category = f.category AND sc.metric = f.metric
),
scores AS (
  SELECT t.category, t.team, a.area, a.area_pos,
         COALESCE((SELECT sum(am.scaled) / count(am.scaled) FROM area_metric am
                   WHERE am.category = t.category AND am.team = t.team AND am.area = a.area
                   HAVING count(am.scaled) > 0), 0.5) AS score
  FROM teams t JOIN areas a ON a.category = t.category
)
SELECT s.category, s.team, s.area, r.rule_pos, CASE WHEN s.score >= 0.75 THEN 'high' WHEN s.score >= 0.5 THEN 'mid_high' WHEN s.score >= 0.25 THEN 'mid_low' ELSE 'low' END AS band, t.advice
FROM scores s
JOIN (SELECT category, area, min(rule_pos) AS rule_pos FROM advice_rules GROUP BY ALL) r USING (category, area)
LEFT JOIN (SELECT DISTINCT ON (category, area, band) category, area, band, advice FROM advice_rules) t
  ON t.category = s.category AND t.area = s.area AND t.band = CASE WHEN s.score >= 0.75 THEN 'high' WHEN s.score >= 0.5 THEN 'mid_high' WHEN s.score >= 0.25 THEN 'mid_low' ELSE 'low' END
