-- english_streams: reference result in DuckDB SQL over the stored tables.
WITH sp AS (SELECT DISTINCT response_id, snapshot_ts, game, body FROM streams_responses),
sp_ok AS (SELECT * FROM sp WHERE json_valid(body) AND json_type(body, '$.streams') = 'ARRAY'),
sp_idx AS (SELECT response_id, snapshot_ts, game, body,
                  unnest(generate_series(0, CAST(json_array_length(body, '$.streams') AS BIGINT) - 1)) AS i FROM sp_ok),
sp_el AS (SELECT response_id, snapshot_ts, game, i, json_extract(body, '$.streams[' || i || ']') AS e FROM sp_idx),
streams AS (
  SELECT response_id, snapshot_ts, game, CAST(i + 1 AS INTEGER) AS pos,
         json_extract_string(e, '$.channel.name') AS channel,
         json_extract_string(e, '$.channel.language') AS language
  FROM sp_el WHERE json_type(e, '$.channel.name') = 'VARCHAR'),
english AS (SELECT * FROM streams WHERE language = 'en')
SELECT response_id, snapshot_ts, game, pos, channel, language FROM english
