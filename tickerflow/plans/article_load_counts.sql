-- Per (run_date, ticker): requests, fetched articles and inserted articles.
WITH bodies AS (
    SELECT request_id, ticker, run_date, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM news_responses
), items AS (
    SELECT b.request_id, b.ticker, b.run_date, b.fetched_at, (u.i - 1) AS pos,
           json_extract(b.j, '$.results[' || (u.i - 1) || ']') AS it
    FROM bodies b, LATERAL (SELECT unnest(range(1, CAST(json_array_length(b.j, '$.results') AS BIGINT) + 1)) AS i) u
    WHERE b.j IS NOT NULL AND json_type(b.j, '$.results') = 'ARRAY'
), articles AS (
    SELECT request_id, CAST(pos AS INTEGER) AS pos, fetched_at, run_date AS date, ticker,
           json_extract_string(it, '$.published_utc') AS published_at,
           json_extract_string(it, '$.title') AS title,
           json_extract_string(it, '$.publisher.name') AS publisher,
           json_extract_string(it, '$.author') AS author,
           json_extract_string(it, '$.article_url') AS article
    FROM items
)
, incoming AS (
    SELECT * FROM articles WHERE ticker IN (SELECT ticker FROM tickers)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title, published_at
                                 ORDER BY date COLLATE "C", ticker COLLATE "C", fetched_at, request_id, pos) AS rn
    FROM incoming
), inserted AS (
    SELECT request_id FROM ranked r WHERE rn = 1 AND NOT EXISTS (
        SELECT 1 FROM stored_articles s WHERE s.title IS NOT DISTINCT FROM r.title
                                         AND s.published_at IS NOT DISTINCT FROM r.published_at)
)
SELECT n.run_date, n.ticker, count(*) AS requests,
       coalesce(sum((SELECT count(*) FROM articles a WHERE a.request_id = n.request_id)), 0) AS fetched,
       coalesce(sum((SELECT count(*) FROM inserted i WHERE i.request_id = n.request_id)), 0) AS inserted
FROM news_responses n GROUP BY n.run_date, n.ticker
