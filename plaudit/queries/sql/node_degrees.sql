SELECT * FROM degrees
