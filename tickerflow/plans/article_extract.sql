-- One article per element of each news response's results array.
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
SELECT * FROM articles
