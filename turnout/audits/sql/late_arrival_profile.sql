SELECT
    appt_month,
    count(*) AS n_appointments,
    count(*) FILTER (loaded_at::DATE - appt_day > 7) AS n_over_week,
    count(*) FILTER (loaded_at > appt_at + INTERVAL 1 MONTH) AS n_after_holdback,
    max(loaded_at::DATE - appt_day)::INT AS max_delay_days
FROM visits
GROUP BY appt_month
