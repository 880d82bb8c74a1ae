SELECT DISTINCT word FROM own_stopwords
