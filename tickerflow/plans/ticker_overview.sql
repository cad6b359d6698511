-- One row per tracked ticker: valid ticks, last price, active requests, stored articles, last close.
WITH parsed AS (
    SELECT msg_offset AS seq, ingested_at, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM tick_messages
), fields AS (
    SELECT seq, ingested_at, value,
           CASE WHEN json_type(j, '$.stock_ticker') = 'VARCHAR' THEN json_extract_string(j, '$.stock_ticker') END AS stock_ticker,
           TRY_CAST(json_extract_string(j, '$.current_price') AS DOUBLE) AS p,
           json_extract_string(j, '$.time') AS t,
           json_extract_string(j, '$.size') AS s
    FROM parsed
), ticks AS (
    SELECT seq, ingested_at, value, stock_ticker,
           CASE WHEN isfinite(p) THEN p END AS current_price,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(t AS TIMESTAMPTZ) END AS time,
           TRY_CAST(s AS BIGINT) AS size
    FROM fields
), valid AS (
    SELECT * FROM ticks WHERE stock_ticker IS NOT NULL AND current_price IS NOT NULL AND time IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY time DESC, seq DESC) AS rn,
           count(*) OVER (PARTITION BY stock_ticker) AS n FROM valid
), closes AS (
    SELECT ticker, business_day, close_price,
           row_number() OVER (PARTITION BY ticker ORDER BY business_day DESC, id ASC) AS rn FROM daily_bars
), universe AS (SELECT DISTINCT ticker FROM tickers)
SELECT u.ticker, coalesce(t.n, 0) AS ticks, t.current_price AS last_price,
       (SELECT count(*) FROM subscriptions s WHERE s.stock_ticker = u.ticker AND s.is_active = 1) AS active_requests,
       (SELECT count(*) FROM stored_articles a WHERE a.ticker = u.ticker) AS articles,
       c.close_price AS last_close, c.business_day
FROM universe u
LEFT JOIN ranked t ON t.stock_ticker = u.ticker AND t.rn = 1
LEFT JOIN closes c ON c.ticker = u.ticker AND c.rn = 1
