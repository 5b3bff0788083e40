SELECT pat_id, condition_name, min(noted_at) AS first_at, max(noted_at) AS last_at
FROM evidence
WHERE NOT charted AND noted_at IS NOT NULL
GROUP BY ALL
