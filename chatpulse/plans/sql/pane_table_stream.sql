-- pane_table_stream: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')), counted AS (SELECT * FROM msgs WHERE ts IS NOT NULL AND channel <> 'error'),
p AS (SELECT make_timestamp((epoch_us(ts) // 4000000 + 1) * 4000000) AS pane_end, channel, count(*) AS message_count
      FROM counted GROUP BY 1, 2)
SELECT * FROM p WHERE pane_end > (SELECT max(pane_end) FROM p) - INTERVAL 3600 SECONDS
