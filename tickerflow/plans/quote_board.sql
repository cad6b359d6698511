-- Latest price per ticker with the percent change from the last stored close.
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
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY time DESC, seq DESC) AS rn FROM valid
), latest AS (
    SELECT stock_ticker, current_price, time AS last_time FROM ranked WHERE rn = 1
), closes AS (
    SELECT ticker, business_day, close_price,
           row_number() OVER (PARTITION BY ticker ORDER BY business_day DESC, id ASC) AS rn
    FROM daily_bars
), board AS (
    SELECT l.stock_ticker, l.current_price, l.last_time, c.close_price AS last_close, c.business_day,
           CASE WHEN c.close_price <> 0 THEN (l.current_price - c.close_price) / c.close_price * 100 END AS pct
    FROM latest l LEFT JOIN closes c ON c.ticker = l.stock_ticker AND c.rn = 1
)
SELECT stock_ticker, current_price, last_time, last_close, business_day,
       CAST(round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS price_change
FROM board ORDER BY stock_ticker
