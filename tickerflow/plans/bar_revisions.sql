-- Rejected incoming bars against the bar kept for their ticker and day.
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
), incoming AS (
    SELECT * FROM bars
    WHERE ticker IN (SELECT ticker FROM tickers) AND business_day BETWEEN date_from AND date_to
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, business_day ORDER BY fetched_at, request_id, pos) AS rn,
           EXISTS (SELECT 1 FROM daily_bars d WHERE d.ticker = incoming.ticker AND d.business_day = incoming.business_day) AS stored
    FROM incoming
), stored_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, business_day ORDER BY id) AS n FROM daily_bars)
    WHERE n = 1
), kept AS (
    SELECT ticker, business_day, volume, volume_weighted, open_price, close_price, highest_price, lowest_price, transactions_number FROM stored_once
    UNION ALL SELECT ticker, business_day, volume, volume_weighted, open_price, close_price, highest_price, lowest_price, transactions_number FROM ranked WHERE rn = 1 AND NOT stored
), compared AS (
    SELECT r.request_id, r.pos, r.ticker, r.business_day, r.fetched_at,
           CASE WHEN r.stored THEN 'stored' ELSE 'repeat' END AS reason,
           list_filter([
               CASE WHEN r.volume IS DISTINCT FROM k.volume THEN {'field': 'volume', 'kept': k.volume::DOUBLE, 'incoming': r.volume::DOUBLE} END,
               CASE WHEN r.volume_weighted IS DISTINCT FROM k.volume_weighted THEN {'field': 'volume_weighted', 'kept': k.volume_weighted::DOUBLE, 'incoming': r.volume_weighted::DOUBLE} END,
               CASE WHEN r.open_price IS DISTINCT FROM k.open_price THEN {'field': 'open_price', 'kept': k.open_price::DOUBLE, 'incoming': r.open_price::DOUBLE} END,
               CASE WHEN r.close_price IS DISTINCT FROM k.close_price THEN {'field': 'close_price', 'kept': k.close_price::DOUBLE, 'incoming': r.close_price::DOUBLE} END,
               CASE WHEN r.highest_price IS DISTINCT FROM k.highest_price THEN {'field': 'highest_price', 'kept': k.highest_price::DOUBLE, 'incoming': r.highest_price::DOUBLE} END,
               CASE WHEN r.lowest_price IS DISTINCT FROM k.lowest_price THEN {'field': 'lowest_price', 'kept': k.lowest_price::DOUBLE, 'incoming': r.lowest_price::DOUBLE} END,
               CASE WHEN r.transactions_number IS DISTINCT FROM k.transactions_number THEN {'field': 'transactions_number', 'kept': k.transactions_number::DOUBLE, 'incoming': r.transactions_number::DOUBLE} END
           ], lambda c: c IS NOT NULL) AS changes
    FROM ranked r JOIN kept k USING (ticker, business_day) WHERE r.stored OR r.rn > 1
)
SELECT * FROM compared WHERE len(changes) > 0
