SELECT word, count(*) AS copies FROM english_words GROUP BY word
