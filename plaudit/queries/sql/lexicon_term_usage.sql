SELECT term, lexicon.score,
       term SIMILAR TO '[a-z0-9_]+' AND term NOT IN (SELECT word FROM stopwords) AS can_match,
       count(token) AS n_hits, count(DISTINCT business_id) AS n_businesses,
       count(token) * lexicon.score AS contribution
FROM lexicon LEFT JOIN hits USING (term) GROUP BY term, lexicon.score
