-- Distinct news recipients among active requests with news = 'on'.
SELECT first_name, email_address, stock_ticker, count(*) AS requests
FROM subscriptions WHERE news = 'on' AND is_active = 1
GROUP BY first_name, email_address, stock_ticker
