WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        coalesce(COLUMNS(* EXCLUDE (appt_kept, appt_can, appt_resch, appt_no_show))::VARCHAR, '')
    FROM feature_rows
),
levels AS MATERIALIZED (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE level
),
column_order AS (SELECT json_keys(to_json(texts)) AS names FROM texts LIMIT 1),
margins AS (
    SELECT feature, level, count(*) AS n, list_position((FROM column_order), feature) AS place
    FROM levels GROUP BY feature, level
),
together AS (
    SELECT
        a.feature AS feature_a, a.level AS level_a, b.feature AS feature_b, b.level AS level_b,
        count(*) AS observed
    FROM levels a JOIN levels b USING (row_no)
    GROUP BY ALL
),
independent AS (
    SELECT
        a.feature AS feature_a, a.level AS level_a, b.feature AS feature_b, b.level AS level_b,
        a.n * b.n / (SELECT count(*) FROM texts) AS expected
    FROM margins a JOIN margins b ON a.place < b.place
)
SELECT
    feature_a, feature_b,
    count(DISTINCT level_a)::INT AS n_levels_a,
    count(DISTINCT level_b)::INT AS n_levels_b,
    count(observed)::INT AS n_combinations,
    sqrt(
        sum((coalesce(observed, 0) - expected) ** 2 / expected)
        / (sum(observed) * nullif(least(n_levels_a, n_levels_b) - 1, 0))
    ) AS cramers_v
FROM independent LEFT JOIN together USING (feature_a, level_a, feature_b, level_b)
GROUP BY feature_a, feature_b
