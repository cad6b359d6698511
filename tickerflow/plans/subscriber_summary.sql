-- Per email address: requests, active ones, tickers, news opt-in, registration span.
SELECT email_address, count(*) AS requests, count(*) FILTER (WHERE is_active = 1) AS active,
       count(DISTINCT stock_ticker) AS tickers, coalesce(bool_or(news = 'on'), false) AS news,
       min(registered_at) AS first_registered, max(registered_at) AS last_registered
FROM subscriptions GROUP BY email_address
