-- For each active request, the first stored day on or after its UTC registration date whose low reached it.
WITH bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, business_day ORDER BY id) AS rn FROM daily_bars)
    WHERE rn = 1 AND lowest_price IS NOT NULL
), requests AS (
    SELECT _id, stock_ticker, registered_at, TRY_CAST(trim(price) AS DOUBLE) AS threshold FROM subscriptions
    WHERE is_active = 1 AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(price) AS DOUBLE))
), hits AS (
    SELECT r._id, b.business_day, b.lowest_price,
           row_number() OVER (PARTITION BY r._id ORDER BY b.business_day) AS k
    FROM requests r JOIN bars b ON b.ticker = r.stock_ticker
    WHERE b.lowest_price <= r.threshold
      AND (r.registered_at IS NULL OR b.business_day >= CAST(timezone('UTC', r.registered_at) AS DATE))
)
SELECT r._id, r.stock_ticker, r.threshold, h.business_day AS hit_day, h.lowest_price AS hit_low
FROM requests r LEFT JOIN hits h ON h._id = r._id AND h.k = 1
