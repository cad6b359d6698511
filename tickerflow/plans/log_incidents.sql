-- Distinct error events of a topic, joined while each follows the previous one within 30 minutes.
WITH errors AS (
    SELECT DISTINCT timestamp, level, topic, message FROM audit_logs WHERE level IN ('ERROR', 'CRITICAL')
), gaps AS (
    SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY topic ORDER BY timestamp) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM errors
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY topic ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS incident FROM gaps
)
SELECT topic, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (level = 'CRITICAL') AS critical, list_sort(list(DISTINCT split_part(message, chr(10), 1))) AS causes
FROM numbered GROUP BY topic, incident
