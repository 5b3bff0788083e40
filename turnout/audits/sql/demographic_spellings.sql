WITH listed (feature, spelling, code) AS (
    VALUES
        ('ethnicity', 'hispanic or latino', 1), ('ethnicity', 'hispanic/latino', 1),
        ('race', 'black or african american', 1), ('race', 'black/african american', 1),
        ('race', 'white', 2), ('race', 'asian', 3),
        ('language', 'english', 1), ('language', 'chinese', 2),
        ('language', 'spanish', 3), ('language', 'spanish; castilian', 3),
        ('gender', 'm', 1)
),
typed AS (
    SELECT feature, lower(rtrim(raw, ' ')) AS spelling, count(*) AS n_patients
    FROM (
        SELECT
            unnest(['ethnicity', 'race', 'language', 'gender']) AS feature,
            unnest([pat_ethnicity, pat_race, pat_language, pat_sex]) AS raw
        FROM study_patients
    )
    GROUP BY ALL
),
alike AS (
    SELECT DISTINCT feature, typed.spelling, code AS likely_code,
           regexp_extract(typed.spelling, '\pL+') AS typed_word,
           regexp_extract(listed.spelling, '\pL+') AS listed_word
    FROM typed JOIN listed USING (feature)
    WHERE if(length(listed_word) = 1, typed_word[1] = listed_word,
             levenshtein(regexp_replace(typed_word, '[^a-z]', '?', 'g'), listed_word)
                 <= if(length(listed_word) >= 6, 1, 0))
)
SELECT
    feature, spelling, n_patients,
    coalesce(listed.code, if(feature IN ('race', 'language'), 4, 0)) AS code,
    if(listed.code IS NULL, likely_code, NULL) AS likely_code
FROM typed LEFT JOIN listed USING (feature, spelling) LEFT JOIN alike USING (feature, spelling)
