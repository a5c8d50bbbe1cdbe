-- late_line_quarantine: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
s AS (SELECT line_id, ts, line,
             max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM lines WHERE ts IS NOT NULL)
SELECT line_id, ts, line, (epoch_us(high) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM s WHERE high IS NOT NULL AND epoch_us(ts) < epoch_us(high) - 600000000
