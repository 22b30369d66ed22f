-- Header flag and fields of every distinct CI log line (earliest delivery wins).
WITH lines AS (
    SELECT source, line_no, line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
        FROM ci_log_lines
    )
    WHERE rn = 1
), flagged AS (
    SELECT *, regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})\s+\[id=(\d+)\]\s+([A-Z]+)\s+([^#\s:]+)(?:#(\w+))?:\s?(.*)$') AS is_header
    FROM lines
)
SELECT
    source,
    line_no,
    is_header,
    CASE WHEN is_header THEN regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})', 1) END AS timestamp_raw,
    CASE WHEN is_header THEN regexp_extract(line, '^\S+ \S+\s+\[id=(\d+)\]', 1) END AS thread_id,
    CASE WHEN is_header THEN regexp_extract(line, '^\S+ \S+\s+\[id=\d+\]\s+([A-Z]+)', 1) END AS level,
    CASE WHEN is_header THEN regexp_extract(line, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+([^#\s:]+)', 1) END AS logger,
    CASE WHEN is_header THEN nullif(regexp_extract(line, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#(\w+))?:', 1), '') END AS method,
    CASE WHEN is_header THEN regexp_replace(
        regexp_extract(line, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#\w+)?:\s?(.*)$', 1),
        '^\s+|\s+$', '', 'g') END AS message
FROM flagged
