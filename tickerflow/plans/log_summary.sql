-- Audit events per UTC day, level and topic.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, level, topic, count(*) AS n
FROM audit_logs GROUP BY 1, 2, 3
