-- Every code of the charts and the dictionary, with each condition of its own set that it hides.
WITH codes AS (
    SELECT 'ICD9' AS code_set, upper(rtrim(icd9_code, ' ')) AS code FROM diagnoses
    UNION
    SELECT upper(rtrim(codeset, ' ')), upper(rtrim(codevalue, ' ')) FROM event_codes
),
readings AS (
    SELECT *, unnest([
        [tight],
        [regexp_replace(tight, '^([0-9]{3})([0-9]+)$', '\1.\2')],
        [regexp_replace(regexp_replace(tight, '^0+([0-9]{3}\.)', '\1'), '(\.[0-9]+?)0+$', '\1')],
        regexp_split_to_array(code, '[,;/| \t\r\n]+')
    ][repair_no]) AS corrected
    FROM (SELECT *, regexp_replace(code, '[ \t\r\n]', '', 'g') AS tight FROM codes),
         range(1, 5) AS repairs (repair_no)
)
SELECT
    code_set, code, corrected, condition_name,
    ['spaces', 'missing_dot', 'extra_zeros', 'several_codes'][repair_no] AS repair
FROM readings JOIN condition_rules rule USING (code_set)
WHERE regexp_matches(corrected, rule.codes) AND NOT regexp_matches(code, rule.codes)
QUALIFY row_number()
    OVER (PARTITION BY code_set, code, condition_name ORDER BY repair_no, corrected) = 1
