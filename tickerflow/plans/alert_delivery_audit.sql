-- Deliveries of the mail of every request with a published alert that can be mailed.
WITH parsed AS (
    SELECT alert_offset, ingested_at, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM alert_messages
), fields AS (
    SELECT alert_offset, ingested_at, json_extract_string(j, '$._id') AS _id,
           json_extract_string(j, '$.email_address') AS recipient,
           json_extract_string(j, '$.stock_ticker') AS stock_ticker, trim(json_extract_string(j, '$.price')) AS price
    FROM parsed
), alerts AS (
    SELECT * FROM fields
    WHERE _id IS NOT NULL AND recipient IS NOT NULL AND stock_ticker IS NOT NULL
      AND CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN isfinite(TRY_CAST(price AS DOUBLE)) END
), first_alerts AS (
    SELECT _id, arg_min(recipient, alert_offset) AS recipient, arg_min(stock_ticker, alert_offset) AS stock_ticker,
           count(*) AS messages, min(ingested_at) AS first_alert_at
    FROM alerts GROUP BY _id
), mails AS (
    SELECT f._id, count(d.delivery_id) AS attempts, count(d.delivery_id) FILTER (d.status = 'sent') AS sent,
           min(d.attempted_at) FILTER (d.status = 'sent') AS first_sent_at
    FROM first_alerts f LEFT JOIN mail_deliveries d ON d.kind = 'alert' AND d.subscription_id = f._id
    GROUP BY f._id
)
SELECT f._id, f.recipient, f.stock_ticker, f.messages, f.first_alert_at, m.attempts, m.sent, m.first_sent_at,
       CASE WHEN m.sent > 1 THEN 'repeated' WHEN m.sent = 1 THEN 'delivered' WHEN s.is_active = 0 THEN 'lost'
            ELSE 'waiting' END AS outcome,
       (epoch_us(m.first_sent_at) - epoch_us(f.first_alert_at)) / 1e6 AS delay_seconds
FROM first_alerts f JOIN mails m USING (_id) LEFT JOIN subscriptions s USING (_id)
