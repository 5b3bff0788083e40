-- Terms that the SQL definitions of several jobs build on. A query follows this clause.
-- The dates in braces are those of a study.
WITH

-- Undeleted appointment rows, copies included.
live_rows AS (
    SELECT
        appt_id, appt_patient_id AS pat_id, appt_provider_id, appt_location_id, loaded_at,
        appt_date AS appt_at,
        appt_date::DATE AS appt_day,
        date_trunc('month', appt_date)::DATE AS appt_month,
        appt_create_timestamp::DATE AS booked_day,
        replace(appt_reason, ',', '') AS appt_reason,
        upper(rtrim(appt_kept_ind, ' ')) AS kept_text,
        upper(rtrim(appt_rescheduled_ind, ' ')) AS rescheduled_text,
        upper(rtrim(appt_cancel_ind, ' ')) AS cancel_text,
        if(kept_text IN ('Y', '1'), 1, 0) AS appt_kept,
        if(rescheduled_text = 'Y', 1, 0) AS appt_can,
        if(cancel_text = 'Y', 1, 0) AS appt_resch,
        if(appt_kept + appt_can + appt_resch = 0
           AND kept_text || rescheduled_text || cancel_text IS NOT NULL, 1, 0) AS appt_no_show,
        CASE 1
            WHEN appt_kept THEN 'kept'
            WHEN appt_can THEN 'rescheduled'
            WHEN appt_resch THEN 'cancelled'
            WHEN appt_no_show THEN 'no_show'
            ELSE 'unknown'
        END AS outcome
    FROM appointments
    WHERE upper(rtrim(appt_delete_ind, ' ')) = 'N'
),

study_rows AS (
    SELECT * FROM live_rows
    WHERE appt_at > TIMESTAMP '{start}' AND appt_at < TIMESTAMP '{end}'
),

-- The same, with every appointment once.
live_visits AS (SELECT DISTINCT * FROM live_rows),
visits AS (SELECT DISTINCT * FROM study_rows),

visit_calendar AS (
    SELECT
        appt_id,
        ['Morning', 'Noon', 'Late noon', 'Evening']
            [1 + (hour >= 12)::INT + (hour >= 14)::INT + (hour >= 19)::INT] AS time_of_day,
        ['Winter', 'Spring', 'Summer', ' fall'][quarter(appt_at)] AS season,
        (day_name = 'Sunday')::INT AS weekday_1,
        (day_name = 'Monday')::INT AS weekday_2,
        (day_name = 'Tuesday')::INT AS weekday_3,
        (day_name = 'Wednesday')::INT AS weekday_4,
        (day_name = 'Thursday')::INT AS weekday_5,
        (day_name IN ('Friday', 'Saturday'))::INT AS weekend,
        if(ahead >= 0, least(ahead, 2) + (ahead > 14)::INT, NULL)::INT AS days_made_in_advance
    FROM (
        SELECT appt_id, appt_at, hour(appt_at) AS hour, dayname(appt_at) AS day_name,
               appt_day - booked_day AS ahead
        FROM visits
    )
),

visit_types AS (
    SELECT
        appt_id,
        regexp_matches(reason, '^(d |d-|den)|dental')::INT AS appt_reason_dental,
        regexp_full_match(reason, 'bh[- ] *')::INT AS appt_reason_bh,
        regexp_matches(reason, 'office visit|off visit| ov ')::INT AS appt_reason_off_visit,
        contains(reason, 'established patient')::INT AS appt_reason_est_pat,
        contains(reason, 'established clinic')::INT AS appt_reason_est_clin,
        contains(reason, 'new patient')::INT AS appt_reason_new_pat,
        regexp_matches(reason, 'well child|wc')::INT AS appt_reason_wc,
        contains(reason, 'rout')::INT AS appt_reason_rout
    FROM (SELECT appt_id, lower(appt_reason) AS reason FROM visits)
    WHERE reason IS NOT NULL
),

-- Each day on which a patient has an appointment, with all their rows of earlier days.
earlier_days AS (
    SELECT
        today.pat_id, today.appt_day,
        count(DISTINCT past.appt_id) AS n_visits,
        count(*) FILTER (past.appt_day > today.appt_day - INTERVAL 1 YEAR) AS n_in_year,
        today.appt_day - max(past.appt_day) AS days_since,
        list(DISTINCT past.appt_provider_id) AS providers_met,
        avg(past.appt_kept) AS kept_perc,
        avg(past.appt_can) AS can_perc,
        avg(past.appt_resch) AS resch_perc,
        avg(past.appt_no_show) AS no_show_perc
    FROM (SELECT DISTINCT pat_id, appt_day FROM study_rows) today
    LEFT JOIN study_rows past ON past.pat_id = today.pat_id AND past.appt_day < today.appt_day
    GROUP BY today.pat_id, today.appt_day
),

visit_history AS (
    SELECT DISTINCT
        appt_id,
        n_visits AS previous_appointments,
        (n_visits = 0)::INT AS no_prev_appt,
        if(list_contains(providers_met, appt_provider_id), 1, 0) AS first_appt_w_prov,
        1 + (days_since > 1)::INT + (days_since > 14)::INT AS days_last_appointment,
        n_in_year AS appointment_within_year,
        kept_perc, can_perc, resch_perc, no_show_perc,
        last_labels[1] AS last_appt_kept,
        last_labels[2] AS last_appt_can,
        last_labels[3] AS last_appt_resc,
        last_labels[4] AS last_appt_no_show
    FROM (
        SELECT *, if(lag(appt_day) OVER in_order < appt_day,
                     lag([appt_kept, appt_can, appt_resch, appt_no_show]) OVER in_order,
                     [0, 0, 0, 0]) AS last_labels
        FROM study_rows
        WINDOW in_order AS (PARTITION BY pat_id ORDER BY appt_at, appt_id)
    )
    JOIN earlier_days USING (pat_id, appt_day)
),

visit_rate_bands AS (
    SELECT
        appt_id, least(n_in_year, 2)::INT AS appt_within_year,
        bands[1] AS kept_perc, bands[2] AS resch_perc, bands[3] AS can_perc,
        bands[4] AS no_show_perc
    FROM (
        SELECT appt_id, n_in_year, list_transform(
            [kept_perc, resch_perc, can_perc, no_show_perc],
            lambda rate, position: CASE
                WHEN rate = 0 THEN if(if(position = 1, n_visits, n_in_year) >= 2, 1, 4)
                WHEN rate >= 0.001 AND rate <= 0.2 THEN 2
                WHEN rate >= 0.2001 AND rate <= 0.6 THEN 3
                ELSE 4
            END) AS bands
        FROM visits JOIN earlier_days USING (pat_id, appt_day)
    )
),

live_patients AS (
    SELECT DISTINCT *, lower(rtrim(pat_zip[1:5], ' ')) AS zip
    FROM patients
    WHERE upper(rtrim(pat_delete_ind, ' ')) = 'N'
),

study_patients AS (SELECT * FROM live_patients SEMI JOIN visits USING (pat_id)),

patient_codes AS (
    SELECT
        pat_id,
        if(pat_family_size >= 1, least(pat_family_size, 2), NULL) AS pat_family_size,
        if(ethnicity_text IN ('hispanic or latino', 'hispanic/latino')
           OR race_text = 'hispanic or latino', 1, 0) AS ethnicity,
        coalesce(MAP {'black or african american': 1, 'black/african american': 1,
                      'white': 2, 'asian': 3}[race_text], 4) AS race,
        coalesce(MAP {'english': 1, 'chinese': 2,
                      'spanish': 3, 'spanish; castilian': 3}[language_text], 4) AS language,
        if(upper(rtrim(pat_sex, ' ')) = 'M', 1, 0) AS gender
    FROM (
        SELECT *, lower(rtrim(pat_ethnicity, ' ')) AS ethnicity_text,
               lower(rtrim(pat_race, ' ')) AS race_text,
               lower(rtrim(pat_language, ' ')) AS language_text
        FROM study_patients
    )
),

visit_ages AS (
    SELECT
        appt_id,
        (year(appt_at) - year(pat_date_of_birth))::INT AS age,
        coalesce(1 + (age >= 18)::INT + (age >= 25)::INT + (age >= 45)::INT + (age >= 65)::INT, 5)
            AS pat_age,
        if(appt_provider_id = pat_responsible_provider_id, 1, 0) AS appt_w_resp_prov
    FROM visits JOIN live_patients USING (pat_id)
),

zip_rows AS (SELECT lower(rtrim(zip, ' ')) AS zip, income, lat, lng FROM zip_areas),

patient_incomes AS (
    SELECT DISTINCT
        pat_id,
        if(isfinite(amount) AND amount >= 1,
           1 + (amount > 20000)::INT + (amount > 60000)::INT, NULL) AS income,
        (stated IS NULL)::INT AS imputed
    FROM (
        SELECT
            pat_id,
            if(regexp_full_match(pat_income, ' *-?[0-9]+(\.[0-9]+)? *'),
               nullif(try_cast(pat_income AS DOUBLE), 0), NULL) AS stated,
            round(coalesce(stated, zip_rows.income)) AS amount
        FROM study_patients LEFT JOIN zip_rows USING (zip)
    )
),

clinic_names AS (
    SELECT location_id AS appt_location_id, lower(rtrim(location_display_name, ' ')) AS name
    FROM locations
),

site_rows AS (
    SELECT lower(rtrim(location_name, ' ')) AS name, lat, lng
    FROM location_coords
    WHERE lower(rtrim(site_tag, ' ')) = 'main'
),

clinic_points AS (SELECT DISTINCT * FROM clinic_names JOIN site_rows USING (name)),

-- Every clinic position with every ZIP position.
route_miles AS (
    SELECT
        appt_location_id, zip,
        CASE WHEN isfinite(clinic.lat + clinic.lng + home.lat + home.lng) THEN
            2 * 3958.8 * asin(sqrt(least(1,
                sin(radians(home.lat - clinic.lat) / 2) ** 2
                + cos(radians(clinic.lat)) * cos(radians(home.lat))
                    * sin(radians(home.lng - clinic.lng) / 2) ** 2)))
        END AS miles,
        CASE WHEN miles > 90 THEN 3 WHEN miles >= 7 THEN 2 WHEN miles <= 6 THEN 1 ELSE 0 END AS band
    FROM clinic_points clinic, zip_rows home
),

visit_distances AS (
    SELECT appt_id, coalesce(band, 0) AS appt_dist, min(miles) AS miles
    FROM visits
    JOIN live_patients USING (pat_id)
    LEFT JOIN route_miles USING (appt_location_id, zip)
    GROUP BY ALL
),

visit_providers AS (
    SELECT
        appt_id,
        if(prov_usual_location_id = appt_location_id, 1, 0) AS appt_prov_usual_loc,
        (rtrim(cleaned, ' ') = 'family practice' OR contains(typed, 'family practice'))::INT
            AS prov_fam_prac,
        contains(either, 'dent')::INT AS prov_dent,
        (cleaned LIKE '%phys%assis%' OR typed LIKE '%phys%assis%')::INT AS prov_phys_asst,
        contains(either, 'pcp')::INT AS prov_pcp,
        contains(either, 'mental')::INT AS prov_mental,
        regexp_matches(either, 'gynecology|obgyn')::INT AS prov_obgy,
        contains(either, 'internal medicine')::INT AS prov_intrnl_med,
        contains(either, 'general practice')::INT AS prov_gen_prac
    FROM visits
    LEFT JOIN (
        SELECT *, lower(coalesce(prov_specialty_1, '')) AS cleaned,
               lower(coalesce(prov_specialty_unscrubbed, '')) AS typed,
               cleaned || '|' || typed AS either
        FROM providers
    ) ON prov_id = appt_provider_id
),

insured_periods AS (
    SELECT
        patient_id AS pat_id, policy_start_dt, policy_end_dt,
        list_position(['commercial', 'medicaid', 'medicare'], lower(rtrim(payer_type_name, ' ')))
            AS insurance
    FROM policies JOIN payers USING (payer_name_id)
    WHERE upper(rtrim(payer_delete_ind, ' ')) = 'N' AND insurance IS NOT NULL
),

-- The kinds of insurance in force on an appointment's day, in order of precedence.
visit_cover AS (
    SELECT
        appt_id, insurance, max(policy_start_dt) AS since,
        row_number() OVER (PARTITION BY appt_id ORDER BY since DESC, insurance) AS place
    FROM visits JOIN insured_periods USING (pat_id)
    WHERE appt_day >= policy_start_dt AND appt_day < coalesce(policy_end_dt, 'infinity')
    GROUP BY appt_id, insurance
),

visit_insurance AS (
    SELECT appt_id, coalesce(insurance, 0) AS insurance, since AS policy_start_dt
    FROM visits LEFT JOIN (SELECT * FROM visit_cover WHERE place = 1) USING (appt_id)
),

active_links AS (
    SELECT DISTINCT pat_id, person_id
    FROM person_links
    WHERE upper(rtrim(active_ind, ' ')) = 'Y' AND pat_id IS NOT NULL AND person_id IS NOT NULL
),

-- The diagnosis and procedure codes of each condition, as regular expressions.
condition_rules (code_set, condition_name, codes) AS (
    VALUES
        ('ICD9', 'depression', '^(296|311)'),
        ('ICD9', 'preg', '^(V22|650)'),
        ('ICD9', 'anxiety', '^300'),
        ('ICD9', 'tobacco', '^305\.1 *$'),
        ('ICD9', 'stroke', '^434\.91 *$'),
        ('ICD9', 'drug_dep', '^304'),
        ('ICD9', 'pain', '^308'),
        ('ICD9', 'diabetes', '^250'),
        ('CPT', 'preg', '^(59400|59510) *$')
),

-- Every diagnosis and every linked event that shows a condition.
evidence AS (
    SELECT patient_id AS pat_id, condition_name, diag_date AS noted_at, true AS charted
    FROM diagnoses, condition_rules
    WHERE code_set = 'ICD9' AND regexp_matches(upper(icd9_code), codes) AND patient_id IS NOT NULL
    UNION ALL
    SELECT pat_id, condition_name, startdate, false
    FROM event_codes
    JOIN condition_rules
        ON code_set = upper(rtrim(codeset, ' ')) AND regexp_matches(upper(codevalue), codes)
    JOIN clinical_events USING (eventcodeid)
    JOIN active_links ON person_id = personid
),

patient_conditions AS (
    SELECT
        pat_id,
        if(has_chart AND 'depression' IN found, 1, 0) AS depression,
        if(has_chart AND 'anxiety' IN found, 1, 0) AS anxiety,
        if(has_chart AND 'stroke' IN found, 1, 0) AS stroke,
        if(has_chart AND 'pain' IN found, 1, 0) AS pain,
        if(has_chart AND 'diabetes' IN found, 1, 0) AS diabetes,
        if('preg' IN found, 1, 0) AS preg
    FROM study_patients
    LEFT JOIN (
        SELECT pat_id, bool_or(charted) AS has_chart, list(DISTINCT condition_name) AS found
        FROM evidence
        WHERE charted OR (noted_at < TIMESTAMP '{event_cutoff}' AND condition_name <> 'preg')
        GROUP BY pat_id
    ) USING (pat_id)
),

published_visits AS (
    SELECT * FROM visits SEMI JOIN live_patients USING (pat_id) WHERE appt_reason IS NOT NULL
),

keyed_feature_rows AS (
    SELECT
        pat_id, appt_id, appt_day,
        appt_kept, appt_can, appt_resch, appt_no_show, appt_dist,
        visit_calendar.* EXCLUDE (appt_id),
        days_last_appointment, appt_within_year, COLUMNS('^last_appt_'),
        visit_rate_bands.* EXCLUDE (appt_id, appt_within_year),
        first_appt_w_prov, appt_w_resp_prov, pat_age, income,
        patient_codes.* EXCLUDE (pat_id),
        patient_conditions.* EXCLUDE (pat_id),
        visit_types.* EXCLUDE (appt_id),
        visit_providers.* EXCLUDE (appt_id),
        insurance
    FROM published_visits
    JOIN visit_calendar USING (appt_id)
    JOIN visit_types USING (appt_id)
    JOIN visit_history USING (appt_id)
    JOIN visit_rate_bands USING (appt_id)
    JOIN visit_ages USING (appt_id)
    JOIN visit_distances USING (appt_id)
    JOIN visit_providers USING (appt_id)
    JOIN visit_insurance USING (appt_id)
    JOIN patient_codes USING (pat_id)
    JOIN patient_incomes USING (pat_id)
    JOIN patient_conditions USING (pat_id)
),

feature_rows AS (SELECT * EXCLUDE (pat_id, appt_id, appt_day) FROM keyed_feature_rows)
