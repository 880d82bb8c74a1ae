SELECT (SELECT count(*) FROM businesses) AS n_businesses,
       count(*) AS n_reviews,
       (SELECT count(*) FROM friendships) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM reviews)) AS n_users,
       (sum(coalesce(n_utf16, 0)) // count(*))::BIGINT AS avg_length,
       strftime(min(review_ts), '%Y/%m/%d %I:%M:%S') AS first_review,
       strftime(max(review_ts), '%Y/%m/%d %I:%M:%S') AS last_review,
       (SELECT coalesce(list(business_id ORDER BY n DESC, business_id NULLS FIRST)[:10], [])
        FROM (SELECT business_id, count(*) AS n FROM reviews GROUP BY ALL)) AS top_businesses,
       (SELECT coalesce(list(categories ORDER BY n DESC, categories NULLS FIRST)[:10], [])
        FROM (SELECT categories, count(*) AS n FROM businesses GROUP BY ALL)) AS top_categories,
       (SELECT count(*) FROM degrees) AS n_nodes,
       (SELECT avg(out_degree) FROM degrees) AS mean_degree
FROM decoded
