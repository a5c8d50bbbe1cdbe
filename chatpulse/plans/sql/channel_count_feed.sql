-- channel_count_feed: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')), counted AS (SELECT * FROM msgs WHERE ts IS NOT NULL AND channel <> 'error')
SELECT '(' || channel || ',' || CAST(count(*) AS VARCHAR) || ')' AS value
FROM counted WHERE ts >= TIMESTAMPTZ '2026-05-04 19:00:00+00' AND ts < TIMESTAMPTZ '2026-05-04 20:00:00+00' GROUP BY channel
