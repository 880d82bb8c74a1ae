SELECT * FROM endpoints
