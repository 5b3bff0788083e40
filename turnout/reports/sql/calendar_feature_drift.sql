WITH described AS (
    SELECT
        year(appt_at)::INT AS appt_year,
        count(*) OVER (PARTITION BY appt_year) AS n_in_year,
        appt_no_show, time_of_day, season,
        coalesce(days_made_in_advance::VARCHAR, 'unknown') AS days_made_in_advance
    FROM visits JOIN visit_calendar USING (appt_id)
)
SELECT
    feature, feature_level, appt_year,
    count(*) AS n_appointments,
    count(*) / n_in_year AS share,
    avg(appt_no_show) AS no_show_rate
FROM described UNPIVOT (feature_level FOR feature IN (time_of_day, season, days_made_in_advance))
GROUP BY feature, feature_level, appt_year, n_in_year
