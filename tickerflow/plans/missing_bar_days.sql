-- Weekdays without a stored bar between each ticker's first and last stored day.
WITH span AS (
    SELECT ticker, min(business_day) AS a, max(business_day) AS b FROM daily_bars GROUP BY ticker
), days AS (
    SELECT ticker, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS business_day FROM span
)
SELECT ticker, business_day FROM days
WHERE isodow(business_day) <= 5
  AND NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d.ticker = days.ticker AND d.business_day = days.business_day)
