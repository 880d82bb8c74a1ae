SELECT business_id, token, count(*) AS n_occurrences, term IS NOT NULL AS in_lexicon,
       coalesce(score, 0) AS score
FROM kept_words LEFT JOIN lexicon ON token = term GROUP BY ALL
