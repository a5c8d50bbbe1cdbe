-- chat_line_ingest: reference result in DuckDB SQL over the stored tables.
SELECT DISTINCT line_id, ts, line FROM chat_lines
