-- Ignored flag from the ignore rules (action 'ignore' or null) judged on parsed events.
-- The ignore rules carry no template_id condition, so events need no templates here.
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
), events AS (
    SELECT
        source,
        line_start,
        arg_min(line, line_no) AS header,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE line_no > line_start AND regexp_matches(line, '\S')) AS stack_trace
    FROM located
    WHERE line_start IS NOT NULL
    GROUP BY source, line_start
), fields AS (
    SELECT
        source,
        line_start,
        stack_trace,
        regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+([A-Z]+)', 1) AS level,
        regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+([^#\s:]+)', 1) AS logger,
        regexp_replace(regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#\w+)?:\s?(.*)$', 1),
                       '^\s+|\s+$', '', 'g') AS message
    FROM events
), rules AS (
    SELECT * FROM log_rules WHERE action IS NULL OR action = 'ignore'
)
SELECT
    e.source,
    e.line_start,
    EXISTS (
        SELECT 1 FROM rules r
        WHERE (coalesce(r.level, '') = '' OR r.level = e.level)
          AND r.template_id IS NULL
          AND (coalesce(r.logger_regex, '') = '' OR regexp_matches(coalesce(e.logger, ''), r.logger_regex))
          AND (coalesce(r.message_regex, '') = '' OR regexp_matches(coalesce(e.message, ''), r.message_regex))
          AND (coalesce(r.stack_regex, '') = '' OR regexp_matches(coalesce(e.stack_trace, ''), r.stack_regex))
    ) AS ignored
FROM fields e
