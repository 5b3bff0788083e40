SELECT
    pat_age, income, pat_family_size, ethnicity, race, language, gender,
    count(*) AS n_rows,
    count(DISTINCT pat_id) AS n_patients,
    list_max(map_values(histogram(pat_id))) / count(*) AS top_patient_share,
    min(depression) + min(anxiety) + min(stroke) + min(pain) + min(diabetes) + min(preg)
        AS n_disclosed
FROM keyed_feature_rows
GROUP BY ALL
