-- Requests with a bad threshold, an unknown ticker or a missing address.
WITH checked AS (
    SELECT _id, stock_ticker, price, email_address,
           list_filter([
               CASE WHEN NOT (regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(TRY_CAST(trim(price) AS DOUBLE))) OR price IS NULL THEN 'bad_threshold' END,
               CASE WHEN stock_ticker IS NULL OR stock_ticker NOT IN (SELECT ticker FROM tickers WHERE ticker IS NOT NULL)
                    THEN 'unknown_ticker' END,
               CASE WHEN email_address IS NULL OR trim(email_address) = '' THEN 'missing_email' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM subscriptions
)
SELECT * FROM checked WHERE len(reasons) > 0
