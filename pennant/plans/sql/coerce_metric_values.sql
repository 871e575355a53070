-- coerce_metric_values: DuckDB statement of what the job returns; tables are views under their names.
WITH feed AS (
  SELECT * FROM stat_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
m AS (SELECT seq, table_name, 'H' AS metric, H AS raw_text FROM feed WHERE table_name = 'hit' AND H IS NOT NULL UNION ALL SELECT seq, table_name, 'HR' AS metric, HR AS raw_text FROM feed WHERE table_name = 'hit' AND HR IS NOT NULL UNION ALL SELECT seq, table_name, 'AB' AS metric, AB AS raw_text FROM feed WHERE table_name = 'hit' AND AB IS NOT NULL UNION ALL SELECT seq, table_name, 'SB' AS metric, SB AS raw_text FROM feed WHERE table_name = 'run' AND SB IS NOT NULL UNION ALL SELECT seq, table_name, 'CS' AS metric, CS AS raw_text FROM feed WHERE table_name = 'run' AND CS IS NOT NULL UNION ALL SELECT seq, table_name, 'ERA' AS metric, ERA AS raw_text FROM feed WHERE table_name = 'pitch1' AND ERA IS NOT NULL UNION ALL SELECT seq, table_name, 'IP' AS metric, IP AS raw_text FROM feed WHERE table_name = 'pitch1' AND IP IS NOT NULL UNION ALL SELECT seq, table_name, 'WHIP' AS metric, WHIP AS raw_text FROM feed WHERE table_name = 'pitch1' AND WHIP IS NOT NULL UNION ALL SELECT seq, table_name, 'QS' AS metric, QS AS raw_text FROM feed WHERE table_name = 'pitch2' AND QS IS NOT NULL UNION ALL SELECT seq, table_name, 'SV' AS metric, SV AS raw_text FROM feed WHERE table_name = 'pitch2' AND SV IS NOT NULL UNION ALL SELECT seq, table_name, 'HLD' AS metric, HLD AS raw_text FROM feed WHERE table_name = 'pitch2' AND HLD IS NOT NULL UNION ALL SELECT seq, table_name, 'E' AS metric, E AS raw_text FROM feed WHERE table_name = 'def' AND E IS NOT NULL UNION ALL SELECT seq, table_name, 'FPCT' AS metric, FPCT AS raw_text FROM feed WHERE table_name = 'def' AND FPCT IS NOT NULL UNION ALL SELECT seq, table_name, 'A' AS metric, A AS raw_text FROM feed WHERE table_name = 'def' AND A IS NOT NULL)
SELECT seq, table_name, metric, raw_text, (CASE WHEN regexp_full_match(regexp_replace(raw_text, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(raw_text, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(raw_text, '^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS value FROM m
