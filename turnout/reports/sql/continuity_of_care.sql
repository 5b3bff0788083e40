WITH kept AS (
    SELECT
        pat_id, appt_provider_id, pat_responsible_provider_id,
        count(*) OVER (PARTITION BY pat_id, appt_provider_id) AS n_with_provider
    FROM visits JOIN live_patients USING (pat_id)
    WHERE appt_kept = 1 AND appt_provider_id IS NOT NULL
)
SELECT
    pat_id,
    count(*) AS n_visits,
    count(DISTINCT appt_provider_id) AS n_providers,
    first(appt_provider_id ORDER BY n_with_provider DESC, appt_provider_id) AS top_provider_id,
    max(n_with_provider) / count(*) AS top_provider_share,
    avg(if(appt_provider_id = pat_responsible_provider_id, 1, 0)) AS responsible_share
FROM kept
GROUP BY pat_id
