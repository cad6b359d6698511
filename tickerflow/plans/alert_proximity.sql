-- Percent gap between each active valid request's threshold and its ticker's latest price.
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
), requests AS (
    SELECT *, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS threshold
    FROM subscriptions
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY time DESC, seq DESC) AS rn FROM valid
)
SELECT r._id, r.stock_ticker, r.threshold, l.current_price AS latest_price, l.time AS last_time,
       CASE WHEN r.threshold <> 0 THEN CAST(round(CAST(CAST((l.current_price - r.threshold) / r.threshold * 100 AS VARCHAR)
                                                  AS DECIMAL(38,18)), 2) AS DOUBLE) END AS gap_pct
FROM requests r JOIN ranked l ON l.stock_ticker = r.stock_ticker AND l.rn = 1
WHERE r.is_active = 1 AND r.threshold IS NOT NULL
