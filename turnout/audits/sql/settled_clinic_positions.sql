SELECT
    name AS clinic_name, lat, lng, median_miles,
    count(DISTINCT if(in_use = 1, [lat, lng], NULL)) OVER (PARTITION BY name) AS n_own_positions
FROM ({audits/sql/clinic_position_check.sql})
JOIN clinic_names ON appt_location_id = location_id
WHERE in_use = 1 OR median_miles <= 90
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY in_use DESC, n_appointments DESC, location_id, median_miles, lat, lng
) = 1
