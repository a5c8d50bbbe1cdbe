-- channel_counts_every_tick: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')), counted AS (SELECT * FROM msgs WHERE ts IS NOT NULL AND channel <> 'error'),
at_tick AS (
  SELECT channel, make_timestamp((epoch_us(ts) // 4000000 + 1) * 4000000 + k * 4000000) AS t
  FROM counted, range(900) r(k)),
n AS (SELECT channel, t, count(*) AS message_count FROM at_tick GROUP BY channel, t),
g AS (SELECT *, epoch_us(t) // 4000000 - row_number() OVER (PARTITION BY channel, message_count ORDER BY t) AS island FROM n)
SELECT channel, min(t) AS from_tick, max(t) AS to_tick, message_count FROM g
GROUP BY channel, message_count, island
