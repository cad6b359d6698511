-- Each story with the last tick at its publication and the first tick an hour later or after.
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
), stories AS (
    SELECT DISTINCT ticker, title, published_at, TRY_CAST(published_at AS TIMESTAMPTZ) AS p
    FROM stored_articles
    WHERE ticker IS NOT NULL
      AND regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
), around AS (
    SELECT s.ticker, s.title, s.published_at,
           (SELECT {'p': v.current_price, 't': v.time} FROM valid v WHERE v.stock_ticker = s.ticker AND v.time <= s.p
            ORDER BY v.time DESC, v.seq DESC LIMIT 1) AS b,
           (SELECT {'p': v.current_price, 't': v.time} FROM valid v
            WHERE v.stock_ticker = s.ticker AND v.time >= s.p + INTERVAL 1 HOUR
            ORDER BY v.time, v.seq DESC LIMIT 1) AS a
    FROM stories s WHERE s.p IS NOT NULL
)
SELECT ticker, title, published_at, b.p AS price_before, b.t AS time_before, a.p AS price_after, a.t AS time_after,
       CASE WHEN b.p <> 0 THEN a.p / b.p - 1 END AS price_move
FROM around
