-- Common table expressions that precede every statement in this folder.
WITH
delivered AS (
    SELECT *, list_transform(
                  regexp_extract_all(
                      line || separator,
                      '("(?:\\"|[^"])*"|[^' || separator || ']*)' || separator, 1),
                  lambda field: nullif(
                      CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"')
                           ELSE field END,
                      '')) AS f
    FROM (
        SELECT 'reviews' AS feed, chr(9) AS separator, * FROM review_lines
        UNION ALL SELECT 'businesses', chr(9), * FROM business_lines
        UNION ALL SELECT 'friendships', ',', * FROM friendship_lines
    )
    WHERE line_no != 1 AND line != ''
),
delivered_reviews AS (
    SELECT file_name, line, delivered_at, len(f) AS n_fields, f[1] AS review_id, f[2] AS user_id,
           f[3] AS business_id, f[4] AS review_text, f[5] AS review_date
    FROM delivered WHERE feed = 'reviews'
),
delivered_businesses AS (
    SELECT file_name, line_no, line, delivered_at, len(f) AS n_fields, f[1] AS business_id,
           f[2] AS name, f[3] AS address, f[4] AS city, f[5] AS state, f[6] AS postal_code,
           f[7] AS latitude, f[8] AS longitude, f[9] AS stars, f[10] AS review_count,
           f[11] AS categories
    FROM delivered WHERE feed = 'businesses'
),
delivered_friendships AS (
    SELECT file_name, line, delivered_at, len(f) AS n_fields, f[1] AS src, f[2] AS dst
    FROM delivered WHERE feed = 'friendships'
),
-- Exported and delivered reviews together. Exported ones have no delivered_at.
review_bytes AS (
    SELECT * EXCLUDE (bare),
           CASE WHEN regexp_full_match(bare, '([^=]{4})*([^=]{2}(==)?|[^=]{3}=?)?')
                THEN from_base64(bare || repeat('=', (4 - length(bare) % 4) % 4)) END AS bytes,
           CASE WHEN regexp_full_match(review_date, '[0-9]{1,10}(\.[0-9]+)?')
                THEN split_part(review_date, '.', 1)::BIGINT END AS seconds
    FROM (
        SELECT *, regexp_replace(review_text, '[^A-Za-z0-9+/=]', '', 'g') AS bare
        FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM delivered_reviews)
    )
),
-- The pattern cuts hexadecimal UTF-8 into whole characters and the longest broken pieces.
all_decoded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *,
           coalesce(try(decode(bytes)), array_to_string(list_transform(
               regexp_extract_all(hex(bytes),
                   '(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
                   || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..'),
               lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text,
           length(text) AS n_chars,
           length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS n_utf16,
           octet_length(bytes) AS n_bytes,
           make_timestamp(seconds * 1000000) AS review_ts,
           year(review_ts)::INT AS year,
           list_filter(
               list_transform(string_split(coalesce(text, ''), ' '),
                              lambda piece: lower(regexp_replace(piece, '\W', '', 'g'))),
               lambda piece: piece != '') AS words
    FROM review_bytes
),
all_scored AS (
    SELECT all_decoded.*, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_hits, 0) AS n_hits,
           coalesce(total, 0)::BIGINT AS sentiment
    FROM all_decoded LEFT JOIN (
        SELECT row_no, count(*) AS n_tokens, count(score) AS n_hits, sum(score) AS total
        FROM (SELECT row_no, unnest(words) AS token FROM all_decoded)
        ANTI JOIN stopwords ON token = word LEFT JOIN lexicon ON token = term GROUP BY row_no
    ) USING (row_no)
),
decoded AS (SELECT * FROM all_decoded WHERE delivered_at IS NULL),
scored AS (SELECT * FROM all_scored WHERE delivered_at IS NULL),
all_words AS (
    SELECT row_no, business_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM decoded
),
kept_words AS (SELECT * FROM all_words ANTI JOIN stopwords ON token = word),
hits AS (SELECT * FROM kept_words JOIN lexicon ON token = term),
totals AS (
    SELECT business_id, count(*) AS n_reviews, sum(sentiment)::BIGINT AS sentiment
    FROM scored GROUP BY business_id
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN latitude SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
             THEN latitude::DOUBLE END AS latitude,
        CASE WHEN longitude SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
             THEN longitude::DOUBLE END AS longitude,
        CASE WHEN stars SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
             THEN stars::DOUBLE END AS stars,
        CASE WHEN review_count SIMILAR TO '[0-9]{1,18}'
             THEN review_count::BIGINT END AS review_count)
    FROM businesses
),
listings AS (
    SELECT DISTINCT business_id, trim(item, ' ') AS category
    FROM businesses, unnest(string_split(categories, ',')) AS items(item)
    WHERE trim(item, ' ') != ''
),
located AS (SELECT * FROM typed WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
-- Pairs of different businesses less than a kilometre apart from south to north.
distances AS (
    SELECT a.business_id, b.business_id AS other_id, b.stars AS other_stars,
           round(12742000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))))::BIGINT AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.009 AND a.latitude + 0.009
    WHERE a.business_id != b.business_id
),
endpoints AS (
    SELECT src AS node, 1 AS is_out, 0 AS is_in FROM friendships
    UNION ALL SELECT dst, 0, 1 FROM friendships
),
degrees AS (
    SELECT node, sum(is_out)::BIGINT AS out_degree, sum(is_in)::BIGINT AS in_degree
    FROM endpoints GROUP BY node
),
directed_degrees AS (
    SELECT 'in' AS direction, in_degree AS degree, * FROM degrees
    UNION ALL SELECT 'out', out_degree, * FROM degrees
),
friends AS (
    SELECT src AS user_id, dst AS friend_id FROM friendships WHERE src != dst
    UNION SELECT dst, src FROM friendships WHERE src != dst
),
own_terms AS (
    SELECT split_part(line, chr(9), 1) AS term, split_part(line, chr(9), 2)::INT AS score, line_no
    FROM wordlist_lines
    WHERE file_name = 'terms.tsv' AND regexp_full_match(line, '(?s)[^\t]+\t[+-]?[0-9]{1,9}(\t.*)?')
),
own_stopwords AS (
    SELECT line AS word FROM wordlist_lines WHERE file_name = 'stop.txt' AND line != ''
)
