-- Share of past days after which the price fell as far within 20 bars as it would have to fall now.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, business_day ORDER BY id) AS copy FROM daily_bars
), bars AS (
    SELECT ticker, business_day, CASE WHEN isfinite(close_price) THEN close_price END AS close,
           CASE WHEN isfinite(lowest_price) THEN lowest_price END AS low
    FROM ranked WHERE copy = 1
), ahead AS (
    SELECT ticker, close, min(low) OVER (days ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS low,
           count(*) OVER (days ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS following
    FROM bars WINDOW days AS (PARTITION BY ticker ORDER BY business_day)
), trials AS (
    SELECT ticker, low / close AS ratio FROM ahead WHERE following = 20 AND close > 0 AND low IS NOT NULL
), closes AS (
    SELECT ticker, arg_max(struct_pack(c := close), business_day).c AS last_close FROM bars GROUP BY ticker
), requests AS (
    SELECT _id, stock_ticker, TRY_CAST(trim(price) AS DOUBLE) AS threshold FROM subscriptions
    WHERE is_active = 1
      AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT _id, stock_ticker, threshold, last_close, count(ratio) AS trials,
       count(*) FILTER (ratio <= threshold / last_close) AS hits,
       CASE WHEN count(ratio) > 0 THEN count(*) FILTER (ratio <= threshold / last_close) / count(ratio) END AS hit_share
FROM requests JOIN closes c ON c.ticker = stock_ticker LEFT JOIN trials t ON t.ticker = stock_ticker
WHERE isfinite(threshold) AND last_close > 0
GROUP BY _id, stock_ticker, threshold, last_close
