WITH banded AS (
    SELECT
        unnest(['kept_perc', 'can_perc', 'resch_perc', 'no_show_perc']) AS feature,
        unnest([rates.kept_perc, rates.can_perc, rates.resch_perc, rates.no_show_perc]) AS rate,
        unnest([bands.kept_perc, bands.can_perc, bands.resch_perc, bands.no_show_perc]) AS band,
        n_visits, appt_no_show
    FROM visits
    JOIN earlier_days rates USING (pat_id, appt_day)
    JOIN visit_rate_bands bands USING (appt_id)
)
SELECT
    feature,
    CASE
        WHEN n_visits = 0 THEN 'no_history'
        WHEN rate = 0 THEN 'little_history'
        WHEN rate <= 0.6 THEN 'between_bands'
        ELSE 'high_rate'
    END AS cause,
    count(*) AS n_appointments,
    avg(appt_no_show) AS no_show_rate
FROM banded
WHERE band = 4
GROUP BY ALL
