-- Syslog records strictly within 313 s of 2025-09-15 12:00 UTC, ranked by signed delay.
WITH syslog_firsts AS (
    SELECT source, line_no, line, received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
        FROM syslog_lines
    )
    WHERE rn = 1
), syslog_parts AS (
    SELECT source, line_no, line, received_at,
        regexp_extract(line, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\.(\d+)([+-]\d\d:\d\d) (.*\[\d*\]): (.*)$',
                       ['d', 'hms', 'frac', 'off', 'system', 'message']) AS p
    FROM syslog_firsts
    WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+[+-]\d\d:\d\d .*\[\d*\]: .*$')
), records AS (
    SELECT source, line_no, line AS raw, received_at, p.system AS system, p.message AS message,
        timezone('UTC', try_strptime(p.d || ' ' || p.hms || '.' || rpad(left(p.frac, 6), 6, '0') || p.off,
                                     '%Y-%m-%d %H:%M:%S.%f%z')) AS timestamp
    FROM syslog_parts
), near AS (
    SELECT source, line_no, raw, epoch_us(timestamp) - epoch_us(TIMESTAMP '2025-09-15 12:00:00') AS delay_us
    FROM records WHERE timestamp IS NOT NULL
)
SELECT row_number() OVER (ORDER BY delay_us, source, line_no) AS rank, source, line_no, delay_us,
    delay_us::DOUBLE / 1e6 AS delay_seconds, raw
FROM near WHERE abs(delay_us) < 313000000
