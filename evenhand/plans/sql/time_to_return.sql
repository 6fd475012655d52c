WITH visits AS (
    SELECT DISTINCT screening_id, person_id, screened_at::DATE AS day, race,
           coalesce(decile_score >= 5, false) AS flagged
    FROM screenings
    WHERE person_id IS NOT NULL AND screened_at IS NOT NULL
),
spells AS (
    SELECT race AS grp, flagged, day,
           (SELECT min(later.day) FROM visits AS later
            WHERE later.person_id = own.person_id AND later.day > own.day) AS next_day
    FROM visits AS own
    WHERE race IN ('African-American', 'Caucasian')
),
lengths AS (
    SELECT grp, flagged, (coalesce(next_day, (SELECT max(day) FROM visits)) - day)::INT AS days,
           count(*) AS n, count(next_day) AS n_returned
    FROM spells
    GROUP BY 1, 2, 3
),
risks AS (
    SELECT *, (sum(n) OVER (PARTITION BY grp, flagged ORDER BY days DESC))::BIGINT AS n_at_risk
    FROM lengths
)
SELECT grp, flagged, days, n_at_risk, n_returned, n - n_returned AS n_censored,
       100 * product(1 - n_returned / n_at_risk) OVER (PARTITION BY grp, flagged ORDER BY days)
           AS not_returned_pct
FROM risks
