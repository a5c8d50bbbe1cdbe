-- broadcast_report: reference result in DuckDB SQL over the stored tables.
WITH tg AS (SELECT DISTINCT response_id, snapshot_ts, body FROM top_games_responses),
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
num AS (SELECT refresh_ts, row_number() OVER (ORDER BY refresh_ts) AS seq FROM refreshes),
pr AS (SELECT DISTINCT c.channel, c.refresh_ts, n.seq FROM cat c JOIN num n USING (refresh_ts)),
isl AS (SELECT *, seq - row_number() OVER (PARTITION BY channel ORDER BY seq) AS island FROM pr),
ses AS (SELECT channel, island, min(refresh_ts) AS session_start, max(refresh_ts) AS session_end, count(*) AS refreshes
        FROM isl GROUP BY channel, island),
viewers AS (
  SELECT snapshot_ts, json_extract_string(e, '$.channel.name') AS channel, CAST(json_extract(e, '$.viewers') AS BIGINT) AS viewers
  FROM sp_el WHERE json_type(e, '$.channel.name') = 'VARCHAR' AND json_type(e, '$.viewers') IN ('UBIGINT', 'BIGINT')),
msgs AS (
  SELECT DISTINCT line_id, ts,
         regexp_extract(line, '^:([^! ]+)!', 1) AS "user",
         regexp_extract(line, '^:[^! ]+![^ ]* PRIVMSG #([A-Za-z0-9_]+) :', 1) AS channel
  FROM chat_lines
  WHERE ts IS NOT NULL AND regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+')),
firsts AS (SELECT channel, "user", min(ts) AS first_ts FROM msgs WHERE channel <> 'error' GROUP BY ALL),
chat AS (
  SELECT s.channel, s.session_start, count(*) AS message_count, count(DISTINCT m."user") AS chatters,
         count(DISTINCT m."user") FILTER (WHERE f.first_ts >= s.session_start) AS new_chatters
  FROM ses s JOIN msgs m ON m.channel = s.channel AND m.ts >= s.session_start AND m.ts < s.session_end + INTERVAL 600 SECOND
  JOIN firsts f ON f.channel = m.channel AND f."user" = m."user" GROUP BY ALL)
SELECT s.channel, s.session_start, s.session_end,
       (SELECT list_sort(list(DISTINCT c.game_id)) FROM cat c
         WHERE c.channel = s.channel AND c.refresh_ts BETWEEN s.session_start AND s.session_end) AS games,
       coalesce(message_count, 0) AS message_count, coalesce(chatters, 0) AS chatters, coalesce(new_chatters, 0) AS new_chatters,
       (SELECT max(viewers) FROM viewers v
         WHERE v.channel = s.channel AND v.snapshot_ts >= s.session_start AND v.snapshot_ts < s.session_end + INTERVAL 600 SECOND) AS peak_viewers
FROM ses s LEFT JOIN chat USING (channel, session_start)
