WITH provider_years AS (
    SELECT today.*, count(*) AS n, avg(past.appt_no_show) AS rate
    FROM (SELECT DISTINCT appt_provider_id, appt_day FROM visits) today
    JOIN visits past USING (appt_provider_id)
    WHERE past.appt_day < today.appt_day AND past.appt_day > today.appt_day - INTERVAL 1 YEAR
    GROUP BY ALL
),
clinic_years AS (
    SELECT today.*, count(*) AS n, avg(past.appt_no_show) AS rate
    FROM (SELECT DISTINCT appt_location_id, appt_day FROM visits) today
    JOIN visits past USING (appt_location_id)
    WHERE past.appt_day < today.appt_day AND past.appt_day > today.appt_day - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT
    appt_id,
    coalesce(provider_years.n, 0) AS provider_n, provider_years.rate AS provider_no_show_rate,
    coalesce(clinic_years.n, 0) AS location_n, clinic_years.rate AS location_no_show_rate
FROM visits
LEFT JOIN provider_years USING (appt_provider_id, appt_day)
LEFT JOIN clinic_years USING (appt_location_id, appt_day)
