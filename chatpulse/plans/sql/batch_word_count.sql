-- batch_word_count: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
trimmed AS (SELECT line_id, ts, channel, regexp_replace(message, '[ \t\n\x0B\f\r]+$', '') AS t FROM msgs),
arrays AS (
  SELECT line_id, ts, channel,
         CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]') END AS arr
  FROM trimmed),
tokens AS (
  SELECT line_id, ts, channel, unnest(generate_series(1, len(arr))) AS pos, unnest(arr) AS token FROM arrays),
norm AS (
  SELECT line_id, ts, channel, pos,
         lower(replace(regexp_extract(regexp_extract(token, '(?s)^,?(.*?),?$', 1), '(?s)^\.?(.*?)\.?$', 1),
                       'İ', 'i' || chr(775))) AS word
  FROM tokens),
cleaned AS (
  SELECT * FROM norm
  WHERE word <> '' AND word <> 'error'
    AND length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 2),
kept AS (SELECT * FROM cleaned WHERE word NOT IN (SELECT word FROM stop_words))
SELECT word, count(*) AS count FROM kept GROUP BY word ORDER BY word
