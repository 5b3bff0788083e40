WITH unclassified AS (
    SELECT lower(rtrim(appt_reason, ' ')) AS reason, appt_no_show
    FROM published_visits JOIN visit_types USING (appt_id)
    WHERE COLUMNS('^appt_reason_') = 0
),
reasons AS (
    SELECT
        reason, count(*) AS n, avg(appt_no_show) AS rate,
        (rate + 1.96 ** 2 / (2 * n)) / (1 + 1.96 ** 2 / n) AS middle,
        1.96 * sqrt(rate * (1 - rate) / n + 1.96 ** 2 / (4 * n * n)) / (1 + 1.96 ** 2 / n) AS reach,
        (SELECT avg(appt_no_show) FROM unclassified) AS usual
    FROM unclassified GROUP BY reason
)
SELECT
    reason, n AS n_appointments, rate AS no_show_rate,
    greatest(middle - reach, 0) AS rate_low, least(middle + reach, 1) AS rate_high,
    if(rate <> usual AND abs(usual - middle) > reach, sign(rate - usual), 0)::INT AS stands_out,
    rank() OVER (ORDER BY n DESC) AS count_rank
FROM reasons
