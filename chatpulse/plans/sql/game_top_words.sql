-- game_top_words: reference result in DuckDB SQL over the stored tables.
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
kept AS (SELECT * FROM cleaned WHERE word NOT IN (SELECT word FROM stop_words)), tg AS (SELECT DISTINCT response_id, snapshot_ts, body FROM top_games_responses),
tg_ok AS (SELECT * FROM tg WHERE json_valid(body) AND json_type(body, '$.top') = 'ARRAY'),
tg_idx AS (SELECT response_id, snapshot_ts, body,
                  unnest(generate_series(0, CAST(json_array_length(body, '$.top') AS BIGINT) - 1)) AS i FROM tg_ok),
tg_el AS (SELECT response_id, snapshot_ts, i, json_extract(body, '$.top[' || i || ']') AS e FROM tg_idx),
games AS (
  SELECT response_id, snapshot_ts, CAST(i + 1 AS INTEGER) AS game_rank,
         CAST(json_extract(e, '$.game._id') AS BIGINT) AS game_id,
         json_extract_string(e, '$.game.name') AS game
  FROM tg_el WHERE json_type(e, '$.game._id') IN ('UBIGINT', 'BIGINT')),
sp AS (SELECT DISTINCT response_id, snapshot_ts, game, body FROM streams_responses),
sp_ok AS (SELECT * FROM sp WHERE json_valid(body) AND json_type(body, '$.streams') = 'ARRAY'),
sp_idx AS (SELECT response_id, snapshot_ts, game, body,
                  unnest(generate_series(0, CAST(json_array_length(body, '$.streams') AS BIGINT) - 1)) AS i FROM sp_ok),
sp_el AS (SELECT response_id, snapshot_ts, game, i, json_extract(body, '$.streams[' || i || ']') AS e FROM sp_idx),
streams AS (
  SELECT response_id, snapshot_ts, game, CAST(i + 1 AS INTEGER) AS pos,
         json_extract_string(e, '$.channel.name') AS channel,
         json_extract_string(e, '$.channel.language') AS language
  FROM sp_el WHERE json_type(e, '$.channel.name') = 'VARCHAR'),
english AS (SELECT * FROM streams WHERE language = 'en'),
cat AS (
  SELECT DISTINCT g.refresh_ts, g.game_rank, g.game_id, g.game, s.channel
  FROM (SELECT *, make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000) AS refresh_ts FROM games) g
  JOIN (SELECT *, make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000) AS refresh_ts FROM english) s
    ON g.refresh_ts = s.refresh_ts AND g.game = s.game),
per_refresh AS (
  SELECT channel, refresh_ts, first(game_id ORDER BY game_rank DESC, game_id DESC) AS game_id
  FROM cat GROUP BY channel, refresh_ts),
hist AS (
  SELECT channel, refresh_ts AS valid_from,
         lead(refresh_ts) OVER (PARTITION BY channel ORDER BY refresh_ts) AS valid_to, game_id
  FROM per_refresh),
gdim AS (
  SELECT game_id, first(game ORDER BY refresh_ts DESC, game_rank DESC, game DESC) AS game,
         min(refresh_ts) AS first_seen, max(refresh_ts) AS last_seen
  FROM cat GROUP BY game_id),
refreshes AS (
  SELECT refresh_ts, lag(refresh_ts) OVER (ORDER BY refresh_ts) AS previous_ts
  FROM (SELECT DISTINCT make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000) AS refresh_ts FROM games)),
kw AS (SELECT k.*, (SELECT h.game_id FROM hist h WHERE h.channel = k.channel AND h.valid_from <= k.ts
                      AND (h.valid_to IS NULL OR k.ts < h.valid_to)) AS game_id
       FROM kept k WHERE k.ts IS NOT NULL),
c AS (SELECT game_id, word, count(*) AS count FROM kw WHERE game_id IS NOT NULL GROUP BY game_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY count DESC, word DESC) AS rank FROM c)
SELECT game_id, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
