-- board_churn: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
msgs AS (
  SELECT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel,
         regexp_extract(line, '(?s)^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :(.*)$', 1) AS message
  FROM lines
  WHERE regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')), counted AS (SELECT * FROM msgs WHERE ts IS NOT NULL AND channel <> 'error'), tg AS (SELECT DISTINCT response_id, snapshot_ts, body FROM top_games_responses),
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
at600 AS (
  SELECT *, make_timestamp((epoch_us(ts) // 600000000 + 1) * 600000000 + k * 600000000) AS window_end
  FROM counted, range(6) r(k)),
c AS (SELECT window_end, channel, count(*) AS message_count FROM at600 GROUP BY window_end, channel),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY message_count DESC, channel || ':' DESC) AS rank FROM c),
b AS (SELECT * FROM r WHERE rank <= 50),
ticks AS (SELECT unnest(generate_series((SELECT min(window_end) FROM b) + INTERVAL 600 SECONDS,
                                         (SELECT max(window_end) FROM b), INTERVAL 600 SECONDS)) AS window_end),
cur AS (SELECT window_end, channel, rank FROM b),
prv AS (SELECT window_end + INTERVAL 600 SECONDS AS window_end, channel, rank FROM b)
SELECT t.window_end, c.channel, 'enter' AS change, CAST(c.rank AS INTEGER) AS new_rank, CAST(NULL AS INTEGER) AS old_rank
FROM ticks t JOIN cur c ON c.window_end = t.window_end
WHERE NOT EXISTS (SELECT 1 FROM prv p WHERE p.window_end = t.window_end AND p.channel = c.channel)
UNION ALL
SELECT t.window_end, p.channel, 'leave' AS change, CAST(NULL AS INTEGER) AS new_rank, CAST(p.rank AS INTEGER) AS old_rank
FROM ticks t JOIN prv p ON p.window_end = t.window_end
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.window_end = t.window_end AND c.channel = p.channel)
