-- Each table is joined to one row, so that the columns of an empty table are listed too.
WITH one_row AS (SELECT 1),
cells AS (
    SELECT 'appointments' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM appointments) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'patients' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM patients) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'providers' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM providers) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'person_links' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM person_links) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'clinical_events' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM clinical_events) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'diagnoses' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM diagnoses) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'policies' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM policies) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'payers' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM payers) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'event_codes' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM event_codes) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'locations' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM locations) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'location_coords' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM location_coords) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
    UNION ALL
    SELECT 'zip_areas' AS table_name, * FROM (
        SELECT t.* FROM one_row
        LEFT JOIN (SELECT COLUMNS(*)::VARCHAR, 1 AS present FROM zip_areas) t ON true
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (present)))
)
SELECT
    table_name, column_name,
    count(present) AS n_rows,
    count(present) FILTER (text IS NULL) AS n_null,
    count(present) FILTER (rtrim(text, ' ') = '') AS n_blank
FROM cells
GROUP BY ALL
