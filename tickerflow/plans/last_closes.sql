-- Latest stored business day per ticker and its close (smallest id when the day repeats).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY business_day DESC, id ASC) AS rn FROM daily_bars
)
SELECT ticker, business_day, close_price FROM ranked WHERE rn = 1
