-- message_archive: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+'))
SELECT line_id, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS id, ts,
       CAST(make_timestamp(epoch_us(ts) // 86400000000 * 86400000000) AS DATE) AS day,
       channel, "user", message
FROM msgs
