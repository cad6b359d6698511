-- Alerts of the first run: the first published price change at or below each waiting request's threshold.
WITH bodies AS (
    SELECT response_id AS seq, ticker AS stock_ticker, fetched_at AS time,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM quote_responses
), quotes AS (
    SELECT seq, stock_ticker, time, CAST(json_extract_string(j, '$.financialData.currentPrice.raw') AS DOUBLE) AS current_price
    FROM bodies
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
)
SELECT _id, stock_ticker, threshold, seq, current_price, time, email_address AS recipient,
       upper(coalesce(first_name, '')[1]) || coalesce(first_name, '')[2:] AS greeting_name,
       printf('%.2f', round(CAST(CAST(threshold AS VARCHAR) AS DECIMAL(38,18)), 2)) AS threshold_text
FROM pairs WHERE rn = 1
