SELECT pat_id, appt_location_id AS location_id, miles
FROM live_patients JOIN route_miles USING (zip)
WHERE miles IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pat_id ORDER BY miles, appt_location_id) = 1
