-- Timed records of the distinct syslog lines that match the record format.
WITH lines AS (
    SELECT source, line_no, line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
        FROM syslog_lines
    )
    WHERE rn = 1
), parts AS (
    SELECT source, line_no, line,
        regexp_extract(line, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\.(\d+)([+-]\d\d:\d\d) (.*\[\d*\]): (.*)$',
                       ['d', 'hms', 'frac', 'off', 'system', 'message']) AS p
    FROM lines
    WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+[+-]\d\d:\d\d .*\[\d*\]: .*$')
), timed AS (
    SELECT *, try_strptime(p.d || ' ' || p.hms || '.' || rpad(left(p.frac, 6), 6, '0') || p.off,
                           '%Y-%m-%d %H:%M:%S.%f%z') AS ts
    FROM parts
)
SELECT
    source,
    line_no,
    timezone('UTC', ts) AS timestamp,
    p.system AS system,
    p.message AS message,
    line AS raw
FROM timed
WHERE ts IS NOT NULL
