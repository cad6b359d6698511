-- Brute force: the nearest strictly earlier and later tick of every first alert.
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
    SELECT *, TRY_CAST(trim(price) AS DOUBLE) AS threshold FROM subscriptions
    WHERE is_active = 1
      AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), valid_requests AS (
    SELECT * FROM requests WHERE isfinite(threshold)
), pairs AS (
    SELECT r._id, r.stock_ticker, r.threshold, v.seq, v.current_price, v.time, r.first_name, r.last_name,
           r.email_address,
           row_number() OVER (PARTITION BY r._id ORDER BY v.time, v.seq) AS rn
    FROM valid_requests r JOIN valid v ON v.stock_ticker = r.stock_ticker
    WHERE v.current_price <= r.threshold AND (r.registered_at IS NULL OR v.time >= r.registered_at)
), fired AS (
    SELECT * FROM pairs WHERE rn = 1
), around AS (
    SELECT f._id, f.stock_ticker, f.threshold, f.seq, f.current_price, f.time, f.email_address,
           (SELECT v.current_price FROM valid v WHERE v.stock_ticker = f.stock_ticker AND v.time < f.time
            ORDER BY v.time DESC, v.seq DESC LIMIT 1) AS price_before,
           (SELECT v.current_price FROM valid v WHERE v.stock_ticker = f.stock_ticker AND v.time > f.time
            ORDER BY v.time, v.seq LIMIT 1) AS price_after
    FROM fired f
)
SELECT * FROM around
WHERE current_price < (1 - 0.2::DOUBLE) * price_before AND current_price < (1 - 0.2::DOUBLE) * price_after
