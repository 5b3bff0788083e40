SELECT
    feature, feature_level,
    count(*) AS n_rows,
    avg(appt_kept::INT) AS kept_rate,
    avg(appt_can::INT) AS can_rate,
    avg(appt_resch::INT) AS resch_rate,
    avg(appt_no_show::INT) AS no_show_rate
FROM (SELECT COLUMNS(*)::VARCHAR FROM feature_rows)
UNPIVOT INCLUDE NULLS (
    feature_level
    FOR feature IN (COLUMNS(* EXCLUDE (appt_kept, appt_can, appt_resch, appt_no_show)))
)
GROUP BY ALL
