SELECT
    pat_id,
    max(if(condition_name = 'depression', 1, 0)) AS depression,
    max(if(condition_name = 'anxiety', 1, 0)) AS anxiety,
    max(if(condition_name = 'stroke', 1, 0)) AS stroke,
    max(if(condition_name = 'pain', 1, 0)) AS pain,
    max(if(condition_name = 'diabetes', 1, 0)) AS diabetes,
    max(noted_at) FILTER (condition_name = 'preg') AS preg_date
FROM study_patients
LEFT JOIN (FROM evidence WHERE NOT charted AND noted_at < TIMESTAMP '2011-01-31') USING (pat_id)
GROUP BY pat_id
