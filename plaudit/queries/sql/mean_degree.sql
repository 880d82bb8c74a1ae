SELECT count(*) AS n_nodes, avg(out_degree) AS mean_out, avg(in_degree) AS mean_in FROM degrees
