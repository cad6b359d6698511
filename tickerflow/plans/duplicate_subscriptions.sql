-- Requests submitted more than once, identical but for _id and registration time.
SELECT first_name, last_name, email_address, stock_ticker, price, news, is_active, count(*) AS copies,
       list_sort(list(_id)) AS ids,
       arg_min(_id, (registered_at IS NULL, registered_at, _id)) AS keep_id
FROM subscriptions
GROUP BY first_name, last_name, email_address, stock_ticker, price, news, is_active
HAVING count(*) >= 2
