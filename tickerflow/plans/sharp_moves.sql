-- Spells of ticks at least 1 % below the highest or above the lowest price of the hour before them.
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
), seen AS (
    SELECT stock_ticker, time, current_price, max(current_price) OVER hour AS highest, min(current_price) OVER hour AS lowest
    FROM valid WHERE current_price > 0
    WINDOW hour AS (PARTITION BY stock_ticker ORDER BY time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
), marked AS (
    SELECT stock_ticker, 'fall' AS direction, time, current_price / highest - 1 AS move FROM seen WHERE current_price / highest - 1 <= -0.01
    UNION ALL
    SELECT stock_ticker, 'rise', time, current_price / lowest - 1 FROM seen WHERE current_price / lowest - 1 >= 0.01
), gaps AS (
    SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY stock_ticker, direction ORDER BY time) <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
    FROM marked
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY stock_ticker, direction ORDER BY time ROWS UNBOUNDED PRECEDING) AS spell FROM gaps
)
SELECT stock_ticker, direction, min(time) AS started_at, max(time) AS ended_at,
       CASE direction WHEN 'fall' THEN min(move) ELSE max(move) END AS largest_move
FROM numbered GROUP BY stock_ticker, direction, spell
