-- copypasta_waves: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
trimmed AS (SELECT line_id, ts, "user", channel, regexp_replace(message, '[ \t\n\x0B\f\r]+$', '') AS t FROM msgs),
arrays AS (
  SELECT line_id, ts, "user", channel,
         CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]') END AS arr
  FROM trimmed),
tokens AS (
  SELECT line_id, ts, "user", channel, unnest(generate_series(1, len(arr))) AS pos, unnest(arr) AS token FROM arrays),
norm AS (
  SELECT line_id, ts, "user", channel, pos,
         lower(replace(regexp_extract(regexp_extract(token, '(?s)^,?(.*?),?$', 1), '(?s)^\.?(.*?)\.?$', 1),
                       'İ', 'i' || chr(775))) AS word
  FROM tokens),
said AS (
  SELECT line_id, ts, "user", channel, string_agg(word, ' ' ORDER BY pos) AS text
  FROM norm WHERE word <> '' AND ts IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY text ORDER BY ts, line_id)) > 60000000, true) AS starts
  FROM said),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY text ORDER BY ts, line_id) AS run FROM marked)
SELECT text, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS message_count,
       count(DISTINCT "user") AS users, count(DISTINCT channel) AS channels
FROM runs GROUP BY text, run HAVING count(DISTINCT "user") >= 5
