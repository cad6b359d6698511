-- Valid tick messages delivered more than once, grouped by exact text.
WITH parsed AS (
    SELECT msg_offset AS seq, ingested_at, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM tick_messages
), fields AS (
    SELECT seq, ingested_at, value,
           CASE WHEN json_type(j, '$.stock_ticker') = 'VARCHAR' THEN json_extract_string(j, '$.stock_ticker') END AS stock_ticker,
           TRY_CAST(json_extract_string(j, '$.current_price') AS DOUBLE) AS p,
           json_extract_string(j, '$.time') AS t,
           json_extract_string(j, '$.size') AS s
    FROM parsed
), ticks AS (
    SELECT seq, ingested_at, value, stock_ticker,
           CASE WHEN isfinite(p) THEN p END AS current_price,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(t AS TIMESTAMPTZ) END AS time,
           TRY_CAST(s AS BIGINT) AS size
    FROM fields
), valid AS (
    SELECT * FROM ticks WHERE stock_ticker IS NOT NULL AND current_price IS NOT NULL AND time IS NOT NULL
)
SELECT value, count(*) AS copies, min(seq) AS first_offset, max(seq) AS last_offset,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM valid GROUP BY value HAVING count(*) >= 2
