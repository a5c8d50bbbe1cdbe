-- top_chatters: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
c AS (SELECT channel, "user", count(*) AS message_count FROM msgs GROUP BY channel, "user"),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY message_count DESC, "user" ASC) AS rank FROM c)
SELECT channel, CAST(rank AS INTEGER) AS rank, "user", message_count FROM r WHERE rank <= 10
