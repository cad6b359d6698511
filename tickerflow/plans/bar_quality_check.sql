-- Stored bars breaking price laws, lacking prices or repeating a day.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, business_day) AS n FROM daily_bars
), checked AS (
    SELECT id, ticker, business_day, list_filter([
        CASE WHEN open_price IS NULL OR close_price IS NULL OR highest_price IS NULL OR lowest_price IS NULL THEN 'null_price' END,
        CASE WHEN lowest_price > highest_price THEN 'low_above_high' END,
        CASE WHEN open_price < lowest_price OR open_price > highest_price THEN 'open_outside_range' END,
        CASE WHEN close_price < lowest_price OR close_price > highest_price THEN 'close_outside_range' END,
        CASE WHEN close_price <= 0 THEN 'nonpositive_close' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN n > 1 THEN 'repeated_day' END], lambda x: x IS NOT NULL) AS reasons
    FROM counted
)
SELECT * FROM checked WHERE len(reasons) > 0
