SELECT
    appt_id,
    count(*)::INT AS n_kinds,
    max(insurance) FILTER (place = 1) AS insurance,
    max(insurance) FILTER (place = 2) AS second_insurance,
    (count(DISTINCT since) FILTER (place <= 2) = 1)::INT AS tied
FROM visit_cover
GROUP BY appt_id
HAVING n_kinds >= 2
