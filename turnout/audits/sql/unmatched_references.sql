WITH pointers (table_name, column_name, ids, known) AS (
    VALUES
        ('appointments', 'appt_patient_id',
         ARRAY(SELECT appt_patient_id FROM appointments),
         ARRAY(SELECT pat_id FROM patients)),
        ('person_links', 'pat_id',
         ARRAY(SELECT pat_id FROM person_links),
         ARRAY(SELECT pat_id FROM patients)),
        ('diagnoses', 'patient_id',
         ARRAY(SELECT patient_id FROM diagnoses),
         ARRAY(SELECT pat_id FROM patients)),
        ('policies', 'patient_id',
         ARRAY(SELECT patient_id FROM policies),
         ARRAY(SELECT pat_id FROM patients)),
        ('appointments', 'appt_provider_id',
         ARRAY(SELECT appt_provider_id FROM appointments),
         ARRAY(SELECT prov_id FROM providers)),
        ('patients', 'pat_responsible_provider_id',
         ARRAY(SELECT pat_responsible_provider_id FROM patients),
         ARRAY(SELECT prov_id FROM providers)),
        ('appointments', 'appt_location_id',
         ARRAY(SELECT appt_location_id FROM appointments),
         ARRAY(SELECT location_id FROM locations)),
        ('providers', 'prov_usual_location_id',
         ARRAY(SELECT prov_usual_location_id FROM providers),
         ARRAY(SELECT location_id FROM locations)),
        ('clinical_events', 'personid',
         ARRAY(SELECT personid FROM clinical_events),
         ARRAY(SELECT person_id FROM person_links)),
        ('clinical_events', 'eventcodeid',
         ARRAY(SELECT eventcodeid FROM clinical_events),
         ARRAY(SELECT eventcodeid FROM event_codes)),
        ('policies', 'payer_name_id',
         ARRAY(SELECT payer_name_id FROM policies),
         ARRAY(SELECT payer_name_id FROM payers))
),
used AS (SELECT table_name, column_name, unnest(ids) AS id, 1 AS present FROM pointers),
targets AS (SELECT DISTINCT table_name, column_name, unnest(known) AS id, 1 AS found FROM pointers)
SELECT
    table_name, column_name,
    count(present) AS n_rows,
    count(present) FILTER (id IS NULL) AS n_null,
    count(id) FILTER (found IS NULL) AS n_unmatched,
    count(DISTINCT id) FILTER (found IS NULL) AS n_unmatched_ids
FROM (SELECT table_name, column_name FROM pointers)
LEFT JOIN used USING (table_name, column_name)
LEFT JOIN targets USING (table_name, column_name, id)
GROUP BY ALL
