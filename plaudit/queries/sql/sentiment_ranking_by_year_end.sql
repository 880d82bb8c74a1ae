WITH dated AS (
    SELECT business_id, year, sentiment
    FROM scored WHERE business_id IS NOT NULL AND year IS NOT NULL
), standings AS (
    SELECT ends.year,
           row_number() OVER (PARTITION BY ends.year ORDER BY sum(sentiment) DESC, business_id) - 1
               AS rank,
           business_id, sum(sentiment)::BIGINT AS sentiment
    FROM (SELECT DISTINCT year FROM dated) ends JOIN dated ON dated.year <= ends.year
    GROUP BY ends.year, business_id
)
SELECT *, lag(rank) OVER (PARTITION BY business_id ORDER BY year) AS previous_rank
FROM standings QUALIFY rank < 10
