-- chatter_profiles: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
per AS (SELECT "user", channel, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM msgs GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY n DESC, channel) AS k FROM per)
SELECT "user", min(lo) AS first_ts, max(hi) AS last_ts, CAST(sum(n) AS BIGINT) AS message_count, count(*) AS channels,
       max(channel) FILTER (k = 1) AS top_channel
FROM r GROUP BY 1
