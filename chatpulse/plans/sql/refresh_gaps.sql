-- refresh_gaps: reference result in DuckDB SQL over the stored tables.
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
b AS (SELECT min(make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000)) AS lo, max(make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000)) AS hi FROM top_games_responses),
p AS (SELECT unnest(generate_series(lo, hi, INTERVAL 600 SECONDS)) AS period_start FROM b),
st AS (SELECT make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000) AS period_start, count(DISTINCT response_id) AS stored FROM top_games_responses GROUP BY 1),
us AS (SELECT DISTINCT make_timestamp(epoch_us(snapshot_ts) // 600000000 * 600000000) AS period_start FROM games)
SELECT p.period_start, coalesce(st.stored, 0) AS stored
FROM p LEFT JOIN st USING (period_start)
WHERE p.period_start NOT IN (SELECT period_start FROM us)
