WITH spellings AS MATERIALIZED (
    SELECT pat_id, map_from_entries(list((field, corrected))) AS corrected
    FROM ({audits/sql/demographic_corrections.sql})
    GROUP BY pat_id
),
hidden_codes AS MATERIALIZED ({audits/sql/code_corrections.sql}),
settled AS MATERIALIZED ({audits/sql/settled_clinic_positions.sql}),
mended_patients AS MATERIALIZED (
    SELECT patients.* REPLACE (
        coalesce(corrected['pat_ethnicity'], pat_ethnicity) AS pat_ethnicity,
        coalesce(corrected['pat_race'], pat_race) AS pat_race,
        coalesce(corrected['pat_language'], pat_language) AS pat_language,
        coalesce(corrected['pat_sex'], pat_sex) AS pat_sex)
    FROM patients LEFT JOIN spellings USING (pat_id)
),
mended_diagnoses AS MATERIALIZED (
    FROM diagnoses
    UNION ALL
    SELECT diagnoses.* REPLACE (corrected AS icd9_code)
    FROM diagnoses JOIN hidden_codes ON code_set = 'ICD9' AND code = upper(rtrim(icd9_code, ' '))
),
mended_codes AS MATERIALIZED (
    SELECT eventcodeid, codeset, coalesce(min(corrected), any_value(entry.codevalue)) AS codevalue
    FROM event_codes entry
    LEFT JOIN (
        FROM hidden_codes ANTI JOIN condition_rules rule
            ON rule.code_set = hidden_codes.code_set AND regexp_matches(code, rule.codes)
    ) ON code_set = upper(rtrim(codeset, ' ')) AND code = upper(rtrim(entry.codevalue, ' '))
    GROUP BY eventcodeid, codeset
),
mended_positions AS MATERIALIZED (
    SELECT name AS location_name, 'main' AS site_tag, lat, lng
    FROM site_rows ANTI JOIN settled ON clinic_name = name
    UNION ALL
    SELECT clinic_name, 'main', lat, lng FROM settled
),
old_run AS MATERIALIZED (SELECT * EXCLUDE (pat_id, appt_day) FROM keyed_feature_rows),
new_run AS MATERIALIZED (
    WITH patients AS (FROM mended_patients), diagnoses AS (FROM mended_diagnoses),
         event_codes AS (FROM mended_codes), location_coords AS (FROM mended_positions)
    FROM (
        {terms}
        SELECT * EXCLUDE (pat_id, appt_day) FROM keyed_feature_rows
    )
)
SELECT * EXCLUDE (change_kind) FROM ({plans/sql/changed_appointments.sql})
