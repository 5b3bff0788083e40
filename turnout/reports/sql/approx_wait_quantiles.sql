WITH waits AS (
    SELECT appt_location_id, 'lead_time' AS measure_name, appt_day - booked_day AS days FROM visits
    UNION ALL
    SELECT appt_location_id, 'since_last', days_since
    FROM visits JOIN earlier_days USING (pat_id, appt_day)
),
sorted AS (
    SELECT appt_location_id, measure_name, count(*) AS n_values, list(days ORDER BY days) AS days
    FROM waits
    WHERE appt_location_id IS NOT NULL AND days >= 0
    GROUP BY ALL
)
SELECT
    appt_location_id, measure_name, pct, n_values,
    days[(n_values * pct + 99) // 100]::INT AS n_days
FROM sorted, unnest([25, 50, 75, 90, 99]) percentiles (pct)
