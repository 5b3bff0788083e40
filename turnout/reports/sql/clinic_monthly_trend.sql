WITH months AS (
    SELECT generate_series::DATE AS first_day
    FROM generate_series(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 MONTH)
),
trend AS (
    SELECT
        location_id,
        first_day AS appt_month,
        count(appt_id) AS n_appointments,
        count(*) FILTER (appt_no_show = 1) AS n_no_show,
        avg(appt_no_show) AS no_show_rate
    FROM (FROM locations, months)
    LEFT JOIN visits ON appt_location_id = location_id AND visits.appt_month = first_day
    GROUP BY location_id, first_day
)
SELECT trend.*, year_before.no_show_rate AS rate_year_before
FROM trend
LEFT JOIN trend year_before
    ON year_before.location_id = trend.location_id
    AND year_before.appt_month = trend.appt_month - INTERVAL 1 YEAR
