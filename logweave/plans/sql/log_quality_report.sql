-- Per CI log file: delivery and parsing health.
WITH firsts AS (
    SELECT source, line_no, line, received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
        FROM ci_log_lines
    )
    WHERE rn = 1
), heads AS (
    SELECT *,
        CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#\w+)?:\s?.*$')
             THEN line_no END AS head,
        lead(received_at) OVER (PARTITION BY source ORDER BY line_no) AS next_arrival
    FROM firsts
), located AS (
    SELECT *, max(head) OVER (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS line_start
    FROM heads
), events AS (
    SELECT source, line_start, count(*) AS n_lines,
        arg_min(line, line_no) AS header
    FROM located
    WHERE line_start IS NOT NULL
    GROUP BY source, line_start
), event_stats AS (
    SELECT source,
        count(*) AS events,
        count(*) FILTER (WHERE try_strptime(substr(header, 1, 28), '%Y-%m-%d %H:%M:%S.%f%z') IS NULL) AS bad_timestamps,
        max(n_lines) AS max_event_lines
    FROM events
    GROUP BY source
), line_stats AS (
    SELECT source,
        count(*) AS lines,
        count(*) FILTER (WHERE line_start IS NULL) AS preamble,
        count(*) FILTER (WHERE NOT regexp_matches(line, '\S')) AS blank,
        min(line_no) AS first_line,
        max(line_no) AS last_line,
        count(*) FILTER (WHERE received_at > next_arrival + INTERVAL 1 HOUR) AS late
    FROM located
    GROUP BY source
), row_stats AS (
    SELECT source, count(*) AS rows FROM ci_log_lines GROUP BY source
)
SELECT
    r.source,
    r.rows,
    l.lines,
    r.rows - l.lines AS repeated,
    l.preamble,
    coalesce(e.events, 0) AS events,
    coalesce(e.bad_timestamps, 0) AS bad_timestamps,
    l.blank,
    coalesce(e.max_event_lines, 0) AS max_event_lines,
    l.first_line,
    l.last_line,
    l.late
FROM row_stats r
JOIN line_stats l USING (source)
LEFT JOIN event_stats e USING (source)
