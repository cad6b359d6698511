-- Stored news per (date, ticker): rows, distinct stories, distinct publishers.
SELECT date, ticker, count(*) AS articles, count(DISTINCT (title, published_at)) AS stories,
       count(DISTINCT publisher) AS publishers
FROM stored_articles GROUP BY date, ticker
