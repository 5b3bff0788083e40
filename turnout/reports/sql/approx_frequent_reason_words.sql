SELECT word, count(DISTINCT appt_id) AS n_appointments
FROM visits, unnest(regexp_extract_all(lower(appt_reason), '[^ \t\r\n]+')) words (word)
GROUP BY word
HAVING n_appointments >= 0.005 * (SELECT count(appt_reason) FROM visits)
