-- related_channels: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
pairs AS (SELECT DISTINCT "user", channel FROM msgs),
people AS (SELECT * FROM pairs WHERE "user" IN (SELECT "user" FROM pairs GROUP BY 1 HAVING count(*) <= 100)),
sizes AS (SELECT channel, count(*) AS users FROM people GROUP BY 1),
shared AS (
  SELECT a.channel, b.channel AS related, count(*) AS shared_users
  FROM people a JOIN people b ON a."user" = b."user" AND a.channel <> b.channel GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY shared_users DESC, related) AS rank FROM shared)
SELECT channel, CAST(rank AS INTEGER) AS rank, related, shared_users, shared_users / users AS overlap
FROM r JOIN sizes USING (channel) WHERE rank <= 10
