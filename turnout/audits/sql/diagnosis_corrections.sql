SELECT
    patient_id AS pat_id, code, corrected, condition_name, repair,
    count(*) AS n_rows, min(diag_date) AS first_at
FROM diagnoses
JOIN ({audits/sql/code_corrections.sql}) ON code = upper(rtrim(icd9_code, ' '))
WHERE code_set = 'ICD9' AND patient_id IS NOT NULL
GROUP BY ALL
