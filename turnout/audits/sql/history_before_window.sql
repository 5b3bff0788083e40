SELECT
    appt_month,
    count(*) AS n_first_visits,
    count(n_hidden) AS n_returning,
    avg(n_hidden) AS mean_hidden_visits,
    avg(appt_no_show) FILTER (n_hidden IS NULL) AS new_no_show_rate,
    avg(appt_no_show) FILTER (n_hidden IS NOT NULL) AS returning_no_show_rate
FROM visits
SEMI JOIN (FROM visit_history WHERE no_prev_appt = 1) USING (appt_id)
LEFT JOIN (
    SELECT pat_id, count(*) AS n_hidden FROM live_visits
    WHERE appt_at <= TIMESTAMP '2013-01-31' GROUP BY pat_id
) USING (pat_id)
GROUP BY appt_month
