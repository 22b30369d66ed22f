-- Multi-line events: each header line plus the following non-header lines of its file.
WITH lines AS (
    SELECT source, line_no, line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
        FROM ci_log_lines
    )
    WHERE rn = 1
), heads AS (
    SELECT *,
        CASE WHEN regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#\w+)?:\s?.*$')
             THEN line_no END AS head
    FROM lines
), located AS (
    SELECT *, max(head) OVER (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS line_start
    FROM heads
)
SELECT
    source,
    line_start,
    max(line_no) AS line_end,
    count(*)::BIGINT AS n_lines,
    string_agg(line, chr(10) ORDER BY line_no) AS raw
FROM located
WHERE line_start IS NOT NULL
GROUP BY source, line_start
