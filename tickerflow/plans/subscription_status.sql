-- State of every request: invalid, inactive, fired (with the firing tick) or pending.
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
), parsed_requests AS (
    SELECT *, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS threshold
    FROM subscriptions
), pairs AS (
    SELECT r._id, v.seq, v.current_price, v.time,
           row_number() OVER (PARTITION BY r._id ORDER BY v.time, v.seq) AS rn
    FROM parsed_requests r JOIN valid v ON v.stock_ticker = r.stock_ticker
    WHERE r.is_active = 1 AND r.threshold IS NOT NULL AND v.current_price <= r.threshold
      AND (r.registered_at IS NULL OR v.time >= r.registered_at)
), fired AS (
    SELECT * FROM pairs WHERE rn = 1
)
SELECT s._id, s.stock_ticker, s.email_address, s.threshold,
       CASE WHEN s.threshold IS NULL THEN 'invalid'
            WHEN s.is_active IS DISTINCT FROM 1 THEN 'inactive'
            WHEN f._id IS NOT NULL THEN 'fired' ELSE 'pending' END AS status,
       f.time AS fired_time, f.current_price AS fired_price, f.seq AS fired_seq
FROM parsed_requests s LEFT JOIN fired f ON f._id = s._id
