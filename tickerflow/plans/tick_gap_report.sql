-- Neighbouring times more than 15 minutes apart among each session's borders and ticks.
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
), quoted AS (
    SELECT stock_ticker AS ticker, time, CAST(timezone('America/New_York', time) AS DATE) AS day
    FROM valid WHERE stock_ticker IN (SELECT ticker FROM tickers)
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM quoted
), sessions AS (
    SELECT t.ticker, d.day, timezone('America/New_York', d.day + INTERVAL '9 hours 30 minutes') AS opens,
           timezone('America/New_York', d.day + INTERVAL 16 HOUR) AS closes
    FROM (SELECT DISTINCT ticker FROM tickers) t, days d WHERE isodow(d.day) <= 5
), times AS (
    SELECT ticker, day, opens AS time FROM sessions
    UNION ALL SELECT ticker, day, closes FROM sessions
    UNION ALL SELECT q.ticker, q.day, q.time FROM quoted q JOIN sessions s USING (ticker, day)
              WHERE q.time BETWEEN s.opens AND s.closes
), gaps AS (
    SELECT ticker, day, lag(time) OVER (PARTITION BY ticker, day ORDER BY time) AS gap_start, time AS gap_end FROM times
)
SELECT ticker, day, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps WHERE gap_end - gap_start > INTERVAL 15 MINUTE
