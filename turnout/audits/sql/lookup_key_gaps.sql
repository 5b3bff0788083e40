WITH wanted AS (
    SELECT 'zip_areas' AS lookup_name, lower(rtrim(pat_zip[1:5], ' ')) AS lookup_key, appt_id
    FROM visits JOIN patients USING (pat_id)
    UNION
    SELECT 'location_coords', name, appt_id FROM visits JOIN clinic_names USING (appt_location_id)
),
entries AS (
    SELECT 'zip_areas' AS lookup_name, zip AS lookup_key, lat, lng, 1 AS found FROM zip_rows
    UNION
    SELECT 'location_coords', name, lat, lng, 1 FROM site_rows
)
SELECT
    lookup_name, lookup_key,
    coalesce(max(found), 0) AS listed,
    count(DISTINCT appt_id) AS n_appointments
FROM wanted LEFT JOIN entries USING (lookup_name, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (isfinite(lat + lng)) = 0
