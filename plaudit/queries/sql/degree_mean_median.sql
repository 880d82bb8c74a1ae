SELECT direction, n AS n_nodes, list_avg(d) AS mean_degree, list_median(d) AS median_degree,
       CASE WHEN n = 1 THEN d[1]
            WHEN list_sum(d) % 2 = 0 THEN (d[n // 2] + d[n // 2 + 1]) / 2
            ELSE d[n // 2] END AS report_median
FROM (
    SELECT 'in' AS direction, count(*) AS n, list(in_degree ORDER BY in_degree) AS d FROM degrees
    UNION ALL SELECT 'out', count(*), list(out_degree ORDER BY out_degree) FROM degrees
)
