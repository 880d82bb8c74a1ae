SELECT 'terms.tsv' AS file_name, term AS entry, arg_max(score, line_no) AS score,
       count(*) AS n_lines, count(DISTINCT own_terms.score) > 1 AS conflicting
FROM own_terms GROUP BY term
UNION ALL
SELECT 'stop.txt', word, NULL, count(*), false FROM own_stopwords GROUP BY word
