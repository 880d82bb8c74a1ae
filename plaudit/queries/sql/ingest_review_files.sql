WITH checked AS (
    SELECT *, CASE WHEN n_fields != 5 THEN 'field_count'
                   WHEN review_id IS NULL THEN 'no_id'
                   WHEN review_text IS NOT NULL AND text IS NULL THEN 'bad_text'
                   WHEN review_ts IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM all_decoded WHERE delivered_at IS NOT NULL
)
SELECT file_name, status, review_id, user_id, business_id, text, review_ts
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, status, line AS rejected_line FROM checked WHERE status != 'ok'
