-- feed_value_quality: DuckDB statement of what the job returns; tables are views under their names.
WITH feed AS (
  SELECT * FROM stat_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
m AS (SELECT 'hit' AS table_name, 'H' AS metric, H AS t FROM feed WHERE table_name = 'hit' UNION ALL SELECT 'hit' AS table_name, 'HR' AS metric, HR AS t FROM feed WHERE table_name = 'hit' UNION ALL SELECT 'hit' AS table_name, 'AB' AS metric, AB AS t FROM feed WHERE table_name = 'hit' UNION ALL SELECT 'run' AS table_name, 'SB' AS metric, SB AS t FROM feed WHERE table_name = 'run' UNION ALL SELECT 'run' AS table_name, 'CS' AS metric, CS AS t FROM feed WHERE table_name = 'run' UNION ALL SELECT 'pitch1' AS table_name, 'ERA' AS metric, ERA AS t FROM feed WHERE table_name = 'pitch1' UNION ALL SELECT 'pitch1' AS table_name, 'IP' AS metric, IP AS t FROM feed WHERE table_name = 'pitch1' UNION ALL SELECT 'pitch1' AS table_name, 'WHIP' AS metric, WHIP AS t FROM feed WHERE table_name = 'pitch1' UNION ALL SELECT 'pitch2' AS table_name, 'QS' AS metric, QS AS t FROM feed WHERE table_name = 'pitch2' UNION ALL SELECT 'pitch2' AS table_name, 'SV' AS metric, SV AS t FROM feed WHERE table_name = 'pitch2' UNION ALL SELECT 'pitch2' AS table_name, 'HLD' AS metric, HLD AS t FROM feed WHERE table_name = 'pitch2' UNION ALL SELECT 'def' AS table_name, 'E' AS metric, E AS t FROM feed WHERE table_name = 'def' UNION ALL SELECT 'def' AS table_name, 'FPCT' AS metric, FPCT AS t FROM feed WHERE table_name = 'def' UNION ALL SELECT 'def' AS table_name, 'A' AS metric, A AS t FROM feed WHERE table_name = 'def')
SELECT table_name, metric, count(*) AS lines,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS numeric,
       count(*) FILTER (WHERE t IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(t, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NULL) AS unreadable,
       count(*) FILTER (WHERE t IS NULL) AS missing
FROM m GROUP BY ALL
