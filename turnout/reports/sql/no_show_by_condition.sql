WITH charts AS (SELECT DISTINCT pat_id, condition_name, charted FROM evidence WHERE charted)
SELECT
    condition_name,
    count(charted) AS n_appointments,
    avg(appt_no_show) FILTER (charted) AS rate_with,
    avg(appt_no_show) FILTER (charted IS NULL) AS rate_without,
    rate_with / nullif(rate_without, 0) AS risk_ratio
FROM (SELECT DISTINCT condition_name FROM condition_rules)
LEFT JOIN visits ON pat_id IS NOT NULL
LEFT JOIN charts USING (pat_id, condition_name)
GROUP BY condition_name
