-- Audit events as 'yyyy-MM-dd HH:mm:ss,SSS - LEVEL - topic - message' lines in UTC.
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') || ',' ||
       lpad(CAST(CAST(floor(epoch_us("timestamp") % 1000000 / 1000) AS BIGINT) AS VARCHAR), 3, '0')
       || ' - ' || level || ' - ' || topic || ' - ' || message AS line
FROM audit_logs
