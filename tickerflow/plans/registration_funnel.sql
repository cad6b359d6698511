-- Forms by the day they were posted, requests by the day they were registered.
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
), named AS (
    SELECT submission_id, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day,
           len(list_distinct(list_transform(fields, lambda f: f.name))) AS names,
           list_transform(['first_name', 'last_name', 'email_address', 'stock_ticker', 'price'],
                          lambda n: list_filter(fields, lambda f: f.name = n)[1].value) AS required
    FROM registration_forms
), events AS (
    SELECT day, 1 AS posted,
           CASE WHEN names > 1 AND len(list_filter(required, lambda v: v IS NOT NULL AND v <> '')) = 5 THEN 1 ELSE 0 END
           AS valid, 0 AS stored, 0 AS fired, 0 AS closed
    FROM named
    UNION ALL
    SELECT CAST(registered_at AT TIME ZONE 'UTC' AS DATE), 0, 0, 1,
           CASE WHEN _id IN (SELECT _id FROM pairs) THEN 1 ELSE 0 END, CASE WHEN is_active = 0 THEN 1 ELSE 0 END
    FROM subscriptions WHERE registered_at IS NOT NULL
)
SELECT day, sum(posted)::BIGINT AS posted, sum(valid)::BIGINT AS valid, sum(stored)::BIGINT AS stored,
       sum(fired)::BIGINT AS fired, sum(closed)::BIGINT AS closed
FROM events GROUP BY day
