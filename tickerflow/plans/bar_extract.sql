-- One bar per element of each response's results array, business day in New York time.
WITH bodies AS (
    SELECT request_id, ticker, date_from, date_to, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM bar_responses
), items AS (
    SELECT b.request_id, b.ticker, b.date_from, b.date_to, b.fetched_at, (u.i - 1) AS pos,
           json_extract(b.j, '$.results[' || (u.i - 1) || ']') AS it
    FROM bodies b, LATERAL (SELECT unnest(range(1, CAST(json_array_length(b.j, '$.results') AS BIGINT) + 1)) AS i) u
    WHERE b.j IS NOT NULL AND json_type(b.j, '$.results') = 'ARRAY'
), bars AS (
    SELECT request_id, pos, fetched_at, date_from, date_to, ticker,
           TRY_CAST(json_extract_string(it, '$.v') AS DOUBLE) AS volume,
           TRY_CAST(json_extract_string(it, '$.vw') AS DOUBLE) AS volume_weighted,
           TRY_CAST(json_extract_string(it, '$.o') AS DOUBLE) AS open_price,
           TRY_CAST(json_extract_string(it, '$.c') AS DOUBLE) AS close_price,
           TRY_CAST(json_extract_string(it, '$.h') AS DOUBLE) AS highest_price,
           TRY_CAST(json_extract_string(it, '$.l') AS DOUBLE) AS lowest_price,
           CAST(timezone('America/New_York', make_timestamp(TRY_CAST(json_extract_string(it, '$.t') AS BIGINT) * 1000)::TIMESTAMPTZ) AS DATE) AS business_day,
           TRY_CAST(json_extract_string(it, '$.n') AS BIGINT) AS transactions_number
    FROM items
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, fetched_at, date_from, date_to, ticker, volume, volume_weighted,
       open_price, close_price, highest_price, lowest_price, business_day, transactions_number
FROM bars
