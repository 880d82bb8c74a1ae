SELECT direction, degree, count(*) AS n_nodes,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree))::BIGINT AS n_nodes_up_to
FROM directed_degrees GROUP BY direction, degree
