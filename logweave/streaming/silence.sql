WITH arrivals AS (
    SELECT source, received_at FROM ci_log_lines UNION ALL SELECT source, received_at FROM syslog_lines
), gaps AS (
    SELECT source, received_at AS silent_from, lead(received_at) OVER (PARTITION BY source ORDER BY received_at) AS resumed_at
    FROM arrivals
)
SELECT source, silent_from, resumed_at FROM gaps
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM arrivals)) - silent_from > INTERVAL 6 HOUR
