SELECT
    appt_id,
    max(if(condition_name = 'depression' AND noted_at < appt_day, 1, 0)) AS depression,
    max(if(condition_name = 'anxiety' AND noted_at < appt_day, 1, 0)) AS anxiety,
    max(if(condition_name = 'stroke' AND noted_at < appt_day, 1, 0)) AS stroke,
    max(if(condition_name = 'pain' AND noted_at < appt_day, 1, 0)) AS pain,
    max(if(condition_name = 'diabetes' AND noted_at < appt_day, 1, 0)) AS diabetes
FROM visits LEFT JOIN evidence USING (pat_id)
WHERE pat_id IS NOT NULL
GROUP BY appt_id
