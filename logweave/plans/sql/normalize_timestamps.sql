-- Each incident report's typed moment as an instant: CI-log form first, then ISO-8601; no offset means UTC.
WITH stripped AS (
    SELECT incident_id, reported_at, regexp_replace(reported_at, '^\s+|\s+$', '', 'g') AS t
    FROM incident_reports
), iso AS (
    SELECT *,
        regexp_extract(t, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$',
                       ['d', 'hm', 'sec', 'frac', 'off']) AS p
    FROM stripped
)
SELECT
    incident_id,
    reported_at,
    timezone('UTC', CASE
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}[+-]\d{4}$')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.%f%z')
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
            THEN try_strptime(
                p.d || ' ' || p.hm || CASE WHEN p.sec = '' THEN ':00' ELSE p.sec END
                    || '.' || rpad(p.frac, 6, '0')
                    || CASE WHEN p.off IN ('', 'Z') THEN '+00:00' ELSE p.off END,
                '%Y-%m-%d %H:%M:%S.%f%z')
    END) AS at
FROM iso
