SELECT src, dst FROM delivered_friendships WHERE trim(line, ' ' || chr(9)) != ''
