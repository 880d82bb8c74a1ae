WITH RECURSIVE phrases AS MATERIALIZED (
    SELECT list_filter(string_split(lower(regexp_replace(term, '[^\w ]', '', 'g')), ' '),
                       lambda piece: piece != '') AS phrase,
           arg_min(score, term) AS score
    FROM lexicon GROUP BY phrase
), longest AS MATERIALIZED (
    SELECT row_no, place, len(phrase) AS length, score
    FROM all_words JOIN phrases ON token = phrase[1] JOIN decoded USING (row_no)
    WHERE words[place:place + len(phrase) - 1] = phrase
      AND (len(phrase) > 1 OR token NOT IN (SELECT word FROM stopwords))
    QUALIFY row_number() OVER (PARTITION BY row_no, place ORDER BY len(phrase) DESC) = 1
), successors AS MATERIALIZED (
    SELECT a.row_no, a.place, min(b.place) AS next_place
    FROM longest a JOIN longest b ON a.row_no = b.row_no AND b.place >= a.place + a.length
    GROUP BY ALL
), taken AS (
    SELECT row_no, min(place) AS place FROM longest GROUP BY row_no
    UNION ALL SELECT row_no, next_place FROM taken JOIN successors USING (row_no, place)
)
SELECT business_id, coalesce(sum(score), 0)::BIGINT AS sentiment, count(score) AS n_matches,
       count(*) FILTER (length > 1) AS n_phrase_matches
FROM decoded LEFT JOIN (SELECT * FROM taken JOIN longest USING (row_no, place)) USING (row_no)
GROUP BY business_id
