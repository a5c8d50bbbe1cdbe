-- channel_case_variants: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
c AS (SELECT channel, count(*) AS message_count FROM msgs GROUP BY channel),
f AS (SELECT lower(channel) AS folded, channel, message_count, count(*) OVER (PARTITION BY lower(channel)) AS n FROM c)
SELECT folded, channel, message_count FROM f WHERE n >= 2
