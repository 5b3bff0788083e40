WITH listed AS (
    SELECT
        lower(rtrim(location_name, ' ')) AS name, lat, lng,
        max(if(lower(rtrim(site_tag, ' ')) = 'main', 1, 0)) AS in_use
    FROM location_coords GROUP BY ALL
),
trips AS (
    SELECT
        appt_id, appt_location_id AS location_id, listed.lat, listed.lng, in_use,
        min(2 * 3958.8 * asin(sqrt(least(1,
            sin(radians(home.lat - listed.lat) / 2) ** 2
            + cos(radians(listed.lat)) * cos(radians(home.lat))
                * sin(radians(home.lng - listed.lng) / 2) ** 2)))) AS miles
    FROM visits
    JOIN live_patients USING (pat_id)
    JOIN zip_rows home USING (zip)
    JOIN clinic_names USING (appt_location_id)
    JOIN listed USING (name)
    WHERE isfinite(listed.lat + listed.lng + home.lat + home.lng)
    GROUP BY ALL
)
SELECT
    location_id, lat, lng, in_use, count(*) AS n_appointments, median(miles) AS median_miles,
    (median_miles = min(median_miles) OVER (PARTITION BY location_id))::INT AS closest
FROM trips
GROUP BY location_id, lat, lng, in_use
