WITH old_run AS MATERIALIZED (SELECT * EXCLUDE (pat_id, appt_day) FROM keyed_feature_rows),
new_run AS MATERIALIZED (
    {terms_a_year_later}
    SELECT * EXCLUDE (pat_id, appt_day) FROM keyed_feature_rows
)
FROM ({plans/sql/changed_appointments.sql})
