WITH listed (field, spelling, corrected) AS (
    VALUES
        ('pat_ethnicity', 'hispanic or latino', 'Hispanic or Latino'),
        ('pat_ethnicity', 'hispanic/latino', 'Hispanic or Latino'),
        ('pat_race', 'black or african american', 'Black or African American'),
        ('pat_race', 'black/african american', 'Black or African American'),
        ('pat_race', 'white', 'White'), ('pat_race', 'asian', 'Asian'),
        ('pat_language', 'english', 'English'), ('pat_language', 'chinese', 'Chinese'),
        ('pat_language', 'spanish', 'Spanish'), ('pat_language', 'spanish; castilian', 'Spanish'),
        ('pat_sex', 'm', 'M')
),
entries AS (
    SELECT *, lower(rtrim(typed, ' ')) AS spelling, regexp_extract(spelling, '\pL+') AS word
    FROM (
        UNPIVOT (SELECT pat_id, pat_ethnicity, pat_race, pat_language, pat_sex FROM live_patients)
        ON COLUMNS(* EXCLUDE pat_id) INTO NAME field VALUE typed
    )
)
SELECT DISTINCT pat_id, field, typed, corrected
FROM (FROM entries ANTI JOIN listed USING (field, spelling))
JOIN (SELECT field, corrected, regexp_extract(spelling, '\pL+') AS meant FROM listed) USING (field)
WHERE if(length(meant) = 1, word[1] = meant,
         levenshtein(regexp_replace(word, '[^a-z]', '?', 'g'), meant) <= (length(meant) >= 6)::INT)
  AND NOT list_has_any(
      regexp_extract_all(spelling, '\pL+'),
      ['and', 'declined', 'missing', 'mixed', 'multiple', 'no', 'non', 'not', 'other', 'unknown'])
