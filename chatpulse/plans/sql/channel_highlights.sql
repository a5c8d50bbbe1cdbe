-- channel_highlights: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
counted AS (SELECT * FROM msgs WHERE ts IS NOT NULL AND channel <> 'error'),
begin AS (SELECT min(epoch_us(ts)) AS us FROM counted),
minutes AS (SELECT channel, epoch_us(ts) // 60000000 AS m, count(*) AS n FROM counted GROUP BY 1, 2),
paced AS (
  SELECT a.channel, a.m, a.n, coalesce(sum(b.n), 0) AS base
  FROM minutes a LEFT JOIN minutes b ON a.channel = b.channel AND b.m BETWEEN a.m - 60 AND a.m - 1 GROUP BY 1, 2, 3),
hot AS (SELECT * FROM paced, begin WHERE n >= 5 AND n * 20 >= base AND m * 60000000 >= us + 3600000000),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY channel ORDER BY m) AS run FROM hot)
SELECT channel, make_timestamp(min(m) * 60000000) AS start_ts, make_timestamp((max(m) + 1) * 60000000) AS end_ts,
       CAST(sum(n) AS BIGINT) AS message_count, max(n) AS peak_count
FROM runs GROUP BY channel, run
