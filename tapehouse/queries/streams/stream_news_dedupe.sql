SELECT * FROM {{gold_news}}
