WITH shortest AS (
    SELECT * FROM visit_distances
    QUALIFY row_number() OVER (PARTITION BY appt_id ORDER BY miles NULLS LAST) = 1
)
SELECT
    appt_location_id, appt_dist,
    count(*) AS n_appointments,
    sum(appt_no_show)::BIGINT AS n_no_show,
    avg(appt_no_show) AS no_show_rate,
    avg(miles) AS mean_miles
FROM visits JOIN shortest USING (appt_id)
GROUP BY ALL
