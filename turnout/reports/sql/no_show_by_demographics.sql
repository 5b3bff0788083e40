SELECT
    feature, feature_level,
    count(DISTINCT pat_id) AS n_patients,
    count(*) AS n_appointments,
    sum(appt_no_show)::BIGINT AS n_no_show,
    avg(appt_no_show) AS no_show_rate
FROM (FROM patient_codes UNPIVOT (feature_level FOR feature IN (race, language, gender)))
JOIN visits USING (pat_id)
GROUP BY ALL
