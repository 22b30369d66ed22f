-- Events the ruleset did not ignore.
-- Rules apply in rule_no order, each seeing earlier level changes. Rules with a
-- template_id condition only tag in this ruleset, so they never change level or
-- ignored and are left out of the fold.
WITH RECURSIVE lines AS (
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
), grouped AS (
    SELECT
        source,
        line_start,
        arg_min(line, line_no) AS header,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE line_no > line_start AND regexp_matches(line, '\S')) AS stack_trace
    FROM located
    WHERE line_start IS NOT NULL
    GROUP BY source, line_start
), events AS (
    SELECT
        source,
        line_start,
        stack_trace,
        substr(header, 1, 28) AS timestamp_raw,
        timezone('UTC', try_strptime(substr(header, 1, 28), '%Y-%m-%d %H:%M:%S.%f%z')) AS timestamp,
        regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+([A-Z]+)', 1) AS level,
        regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+([^#\s:]+)', 1) AS logger,
        regexp_replace(regexp_extract(header, '^\S+ \S+\s+\[id=\d+\]\s+[A-Z]+\s+[^#\s:]+(?:#\w+)?:\s?(.*)$', 1),
                       '^\s+|\s+$', '', 'g') AS message
    FROM grouped
), rules AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS k, * FROM log_rules
), fold(source, line_start, k, level, ignored) AS (
    SELECT source, line_start, 0::BIGINT, level, false FROM events
    UNION ALL
    SELECT f.source, f.line_start, f.k + 1,
        CASE WHEN m AND r.action = 'set_level' AND coalesce(r.set_level, '') <> '' THEN r.set_level ELSE f.level END,
        f.ignored OR (m AND (r.action IS NULL OR r.action = 'ignore'))
    FROM fold f
    JOIN rules r ON r.k = f.k + 1
    JOIN events e ON e.source = f.source AND e.line_start = f.line_start
    CROSS JOIN LATERAL (SELECT
        (coalesce(r.level, '') = '' OR r.level = f.level)
        AND r.template_id IS NULL
        AND (coalesce(r.logger_regex, '') = '' OR regexp_matches(coalesce(e.logger, ''), r.logger_regex))
        AND (coalesce(r.message_regex, '') = '' OR regexp_matches(coalesce(e.message, ''), r.message_regex))
        AND (coalesce(r.stack_regex, '') = '' OR regexp_matches(coalesce(e.stack_trace, ''), r.stack_regex)) AS m
    ) AS t
), ruled AS (
    SELECT e.source, e.line_start, e.timestamp, e.timestamp_raw, e.message, f.level, f.ignored
    FROM fold f
    JOIN events e ON e.source = f.source AND e.line_start = f.line_start
    WHERE f.k = (SELECT count(*) FROM rules)
)
SELECT source, line_start, timestamp, level, message FROM ruled WHERE NOT ignored
