SELECT appt_id, lat AS appt_lat, lng AS appt_lng
FROM visits LEFT JOIN clinic_points USING (appt_location_id)
