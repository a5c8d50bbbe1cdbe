-- replayed_line_report: reference result in DuckDB SQL over the stored tables.
SELECT line_id, count(*) AS deliveries FROM chat_lines GROUP BY line_id HAVING count(*) > 1
