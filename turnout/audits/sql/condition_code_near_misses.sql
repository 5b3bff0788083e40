WITH uses AS (
    SELECT 'chart' AS origin, 'ICD9' AS code_set, upper(rtrim(icd9_code, ' ')) AS code,
           patient_id AS pat_id
    FROM diagnoses WHERE patient_id IS NOT NULL
    UNION
    SELECT 'events', upper(rtrim(codeset, ' ')), upper(rtrim(codevalue, ' ')), pat_id
    FROM event_codes
    JOIN clinical_events USING (eventcodeid)
    JOIN active_links ON person_id = personid
),
readings AS (
    SELECT *, unnest([
        [tight],
        [regexp_replace(tight, '^([0-9]{3})([0-9]+)$', '\1.\2')],
        [regexp_replace(regexp_replace(tight, '^0+([0-9]{3}\.)', '\1'), '(\.[0-9]+?)0+$', '\1')],
        regexp_split_to_array(code, '[,;/| \t\r\n]+'),
        [tight]
    ][repair_no]) AS reading
    FROM (SELECT *, regexp_replace(code, '[ \t\r\n]', '', 'g') AS tight FROM uses),
         range(1, 6) AS repairs (repair_no)
),
misses AS (
    SELECT origin, readings.code_set, code, condition_name, pat_id, min(repair_no) AS repair_no
    FROM readings JOIN condition_rules rule
        ON regexp_matches(reading, codes) AND (repair_no = 5 OR rule.code_set = readings.code_set)
    WHERE NOT EXISTS (
        FROM condition_rules own
        WHERE own.code_set = readings.code_set AND own.condition_name = rule.condition_name
          AND regexp_matches(code, own.codes)
    )
    GROUP BY ALL
)
SELECT
    origin, code_set, code, condition_name,
    ['spaces', 'missing_dot', 'extra_zeros', 'several_codes', 'other_code_set'][repair_no]
        AS repair,
    count(*) AS n_patients,
    count(*) - count(flagged) AS n_unflagged
FROM misses
LEFT JOIN (SELECT DISTINCT pat_id, condition_name, true AS flagged FROM evidence)
    USING (pat_id, condition_name)
GROUP BY ALL
