SELECT
    pat_id AS patient_id,
    max(if(condition_name = 'depression', 1, 0)) AS depression,
    max(if(condition_name = 'preg', 1, 0)) AS preg,
    max(if(condition_name = 'anxiety', 1, 0)) AS anxiety,
    max(if(condition_name = 'tobacco', 1, 0)) AS tobacco,
    max(if(condition_name = 'stroke', 1, 0)) AS stroke,
    max(if(condition_name = 'drug_dep', 1, 0)) AS drug_dep,
    max(if(condition_name = 'pain', 1, 0)) AS pain,
    max(if(condition_name = 'diabetes', 1, 0)) AS diabetes
FROM evidence
WHERE charted
GROUP BY pat_id
