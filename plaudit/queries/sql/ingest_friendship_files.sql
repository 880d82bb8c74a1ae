WITH checked AS (
    SELECT *, CASE WHEN n_fields != 2 THEN 'field_count'
                   WHEN src IS NULL OR dst IS NULL THEN 'missing_end' ELSE 'ok' END AS status
    FROM delivered_friendships
)
SELECT file_name, status, src, dst FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, status, line AS rejected_line FROM checked WHERE status != 'ok'
