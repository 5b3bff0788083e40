WITH sources AS (
    SELECT condition_name, bool_or(charted) AS by_chart, bool_or(NOT charted) AS by_events
    FROM evidence SEMI JOIN live_patients USING (pat_id)
    GROUP BY pat_id, condition_name
)
SELECT
    condition_name,
    count(*) FILTER (by_chart AND by_events) AS n_both,
    count(*) FILTER (by_chart AND NOT by_events) AS n_chart_only,
    count(*) FILTER (by_events AND NOT by_chart) AS n_events_only
FROM (SELECT DISTINCT condition_name FROM condition_rules) LEFT JOIN sources USING (condition_name)
GROUP BY condition_name
