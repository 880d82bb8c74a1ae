SELECT direction,
       (row_number() OVER (
           PARTITION BY direction ORDER BY degree DESC, node NULLS FIRST))::INT AS rank,
       node, in_degree, out_degree
FROM directed_degrees QUALIFY rank <= 10
