-- The appointments whose rows differ between two feature tables, old_run and new_run.
WITH old_values AS (
    UNPIVOT (SELECT appt_id, coalesce(COLUMNS(* EXCLUDE appt_id)::VARCHAR, '') FROM old_run)
    ON COLUMNS(* EXCLUDE appt_id)
),
new_values AS (
    UNPIVOT (SELECT appt_id, coalesce(COLUMNS(* EXCLUDE appt_id)::VARCHAR, '') FROM new_run)
    ON COLUMNS(* EXCLUDE appt_id)
),
column_order AS (SELECT json_keys(to_json(old_run)) AS names FROM old_run LIMIT 1),
changed_values AS (
    SELECT DISTINCT appt_id, name, list_position((FROM column_order), name) AS place
    FROM ((FROM old_values EXCEPT FROM new_values) UNION (FROM new_values EXCEPT FROM old_values))
),
changed AS (
    SELECT DISTINCT
        appt_id,
        (SELECT count(*) FROM old_run WHERE appt_id = differing.appt_id) AS n_old_rows,
        (SELECT count(*) FROM new_run WHERE appt_id = differing.appt_id) AS n_new_rows
    FROM ((FROM old_run EXCEPT FROM new_run) UNION (FROM new_run EXCEPT FROM old_run)) differing
)
SELECT
    appt_id,
    CASE 0 WHEN n_old_rows THEN 'inserted' WHEN n_new_rows THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    n_old_rows,
    n_new_rows,
    CASE WHEN n_old_rows > 0 AND n_new_rows > 0 THEN
        coalesce(string_agg(name, ',' ORDER BY place), '')
    END AS changed_columns
FROM changed LEFT JOIN changed_values USING (appt_id)
GROUP BY appt_id, n_old_rows, n_new_rows
