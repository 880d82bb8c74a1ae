SELECT term, arg_max(score, line_no) AS score FROM own_terms GROUP BY term
