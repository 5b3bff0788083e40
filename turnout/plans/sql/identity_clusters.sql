WITH RECURSIVE reachable (pat_id, member) AS (
    SELECT pat_id, pat_id FROM active_links
    UNION
    SELECT reachable.pat_id, other.pat_id
    FROM reachable
    JOIN active_links one ON one.pat_id = member
    JOIN active_links other ON other.person_id = one.person_id
)
SELECT
    reachable.pat_id,
    min(member) AS cluster_id,
    count(DISTINCT member) AS n_patients,
    count(DISTINCT person_id) AS n_persons
FROM reachable JOIN active_links ON active_links.pat_id = member
GROUP BY reachable.pat_id
