-- line_kind_profile: reference result in DuckDB SQL over the stored tables.
WITH lines AS (SELECT DISTINCT line_id, ts, line FROM chat_lines),
s1 AS (SELECT line_id, line,
              CASE WHEN starts_with(line, '@') THEN (CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END) ELSE line END AS r1
       FROM lines)
SELECT CASE WHEN regexp_full_match(line, ':[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+') THEN 'message'
              ELSE split_part(
                CASE WHEN starts_with(r1, ':') THEN (CASE WHEN strpos(r1, ' ') > 0 THEN substr(r1, strpos(r1, ' ') + 1) ELSE '' END) ELSE r1 END,
                ' ', 1) END AS kind, count(*) AS lines FROM s1 GROUP BY 1
