SELECT file_name, len(f)::INT AS n_fields, f[1] AS business_id, f[2] AS name, f[3] AS address,
       f[4] AS city, f[5] AS state, f[6] AS postal_code, f[7] AS latitude, f[8] AS longitude,
       f[9] AS stars, f[10] AS review_count, f[11] AS categories
FROM (
    SELECT file_name, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '')) AS f
    FROM business_lines WHERE line_no != 1
)
