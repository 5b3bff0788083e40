SELECT
    eventcodeid,
    (condition_name = 'depression')::INT AS depression,
    (condition_name = 'preg')::INT AS preg,
    (condition_name = 'anxiety')::INT AS anxiety,
    (condition_name = 'tobacco')::INT AS tobacco,
    (condition_name = 'stroke')::INT AS stroke,
    (condition_name = 'drug_dep')::INT AS drug_dep,
    (condition_name = 'pain')::INT AS pain,
    (condition_name = 'diabetes')::INT AS diabetes
FROM event_codes, condition_rules
WHERE code_set = upper(rtrim(codeset, ' ')) AND regexp_matches(upper(codevalue), codes)
