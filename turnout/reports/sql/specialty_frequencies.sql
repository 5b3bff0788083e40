SELECT
    lower(rtrim(prov_specialty_unscrubbed, ' ')) AS specialty,
    count(*) AS n_providers,
    rank() OVER (ORDER BY n_providers DESC) AS count_rank
FROM providers
GROUP BY specialty
