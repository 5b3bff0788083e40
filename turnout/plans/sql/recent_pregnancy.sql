SELECT
    appt_id,
    max(noted_at) FILTER (noted_at < appt_day) AS preg_date,
    if(preg_date > appt_day - INTERVAL 2 YEAR, 1, 0) AS preg
FROM visits
LEFT JOIN (FROM evidence WHERE NOT charted AND condition_name = 'preg') USING (pat_id)
WHERE pat_id IS NOT NULL
GROUP BY appt_id, appt_day
