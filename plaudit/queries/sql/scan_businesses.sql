SELECT * EXCLUDE (file_name, line_no, line, delivered_at, n_fields)
FROM delivered_businesses WHERE trim(line, ' ' || chr(9)) != ''
