SELECT
    'zip_areas' AS lookup_name,
    zip AS lookup_key,
    count(DISTINCT (income, lat, lng)) AS n_versions,
    count(*) AS n_rows,
    (SELECT count(DISTINCT appt_id) FROM visits JOIN patients USING (pat_id)
     WHERE lower(rtrim(pat_zip[1:5], ' ')) = zip) AS n_appointments
FROM zip_rows
GROUP BY zip
HAVING zip IS NOT NULL AND n_versions > 1
UNION ALL
SELECT
    'location_coords',
    name,
    count(DISTINCT (lat, lng)) AS n_versions,
    count(*),
    (SELECT count(*) FROM visits JOIN clinic_names USING (appt_location_id)
     WHERE clinic_names.name = site_rows.name)
FROM site_rows
GROUP BY name
HAVING name IS NOT NULL AND n_versions > 1
