-- Mails of the newest day with articles: its price alerts, and its digests for requests still open at 19:00 UTC.
WITH polled AS (
    SELECT response_id AS seq, ticker AS stock_ticker, fetched_at AS time,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM quote_responses
), quotes AS (
    SELECT seq, stock_ticker, time, CAST(json_extract_string(j, '$.financialData.currentPrice.raw') AS DOUBLE) AS current_price
    FROM polled
    WHERE json_type(j, '$.financialData.currentPrice.raw') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      AND stock_ticker IN (SELECT ticker FROM tickers)
), rounded AS (
    SELECT *, round(CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38,18)), 2) AS r FROM quotes
), marked AS (
    SELECT *, lag(r) OVER (PARTITION BY stock_ticker ORDER BY time, seq) AS prev FROM rounded
), published AS (
    SELECT seq, stock_ticker, current_price, time FROM marked WHERE prev IS NULL OR prev <> r
), requests AS (
    SELECT *, TRY_CAST(trim(price) AS DOUBLE) AS threshold FROM subscriptions
    WHERE is_active = 1
      AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), pairs AS (
    SELECT r._id, r.stock_ticker, r.threshold, p.seq, p.current_price, p.time, r.email_address, r.first_name,
           row_number() OVER (PARTITION BY r._id ORDER BY p.time, p.seq) AS rn
    FROM requests r JOIN published p ON p.stock_ticker = r.stock_ticker
    WHERE isfinite(r.threshold) AND p.current_price <= r.threshold
      AND (r.registered_at IS NULL OR p.time >= r.registered_at)
), fired AS (
    SELECT * FROM pairs WHERE rn = 1
), bodies AS (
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
), incoming AS (
    SELECT * FROM articles WHERE ticker IN (SELECT ticker FROM tickers)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY title, published_at
                                 ORDER BY date COLLATE "C", ticker COLLATE "C", fetched_at, request_id, pos) AS rn
    FROM incoming
), store AS (
    SELECT date, ticker FROM stored_articles
    UNION ALL
    SELECT date, ticker FROM ordered o
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored_articles s
                                 WHERE s.title IS NOT DISTINCT FROM o.title AND s.published_at IS NOT DISTINCT FROM o.published_at)
), day AS (
    SELECT max(date) AS run_date, CAST(max(date) || ' 19:00:00+00' AS TIMESTAMPTZ) AS news_time FROM store
), readers AS (
    SELECT DISTINCT first_name, email_address, stock_ticker FROM subscriptions, day
    WHERE news = 'on' AND is_active = 1 AND (registered_at IS NULL OR registered_at < news_time)
      AND _id NOT IN (SELECT _id FROM fired, day WHERE time < news_time)
)
SELECT 'alert' AS kind, _id, first_name, email_address AS recipient, stock_ticker,
       printf('%.2f', round(CAST(CAST(threshold AS VARCHAR) AS DECIMAL(38,18)), 2)) AS threshold_text, NULL AS article_count
FROM fired, day WHERE strftime(time, '%Y-%m-%d') = run_date
UNION ALL
SELECT 'digest', NULL, first_name, email_address, stock_ticker, NULL, count(*)
FROM readers JOIN store ON ticker = stock_ticker JOIN day ON date = run_date
GROUP BY first_name, email_address, stock_ticker
