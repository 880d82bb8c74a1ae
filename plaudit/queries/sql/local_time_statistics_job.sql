WITH localized AS (
    SELECT seconds, timezone('Pacific/Auckland', to_timestamp(seconds)) AS clock
    FROM decoded WHERE seconds IS NOT NULL
)
SELECT year(clock)::INT AS year, count(*) AS n_reported, count(*) AS n_exported,
       arg_min(clock, seconds) AS first_review, arg_max(clock, seconds) AS last_review
FROM localized GROUP BY ALL
