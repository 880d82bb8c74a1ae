SELECT avg(coalesce(n_chars, 0)) AS avg_chars,
       (sum(coalesce(n_utf16, 0)) // count(*))::BIGINT AS avg_length
FROM decoded
