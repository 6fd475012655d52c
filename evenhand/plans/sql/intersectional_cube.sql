WITH banded AS (
    SELECT *, two_year_recid AS label, coalesce(decile_score >= 5, false)::INT AS pred,
           CASE WHEN age < 25 THEN 'under_25' WHEN age <= 45 THEN '25_to_45'
                WHEN age > 45 THEN 'over_45' END AS age_band
    FROM screenings
)
SELECT grouping(race, sex, age_band, c_charge_degree)::INT AS rolled_up,
       race, sex, age_band, c_charge_degree, count(*) AS n,
       100 * count(*) FILTER (label = 1) / n AS actual_pct, 100 * avg(pred) AS predicted_pct,
       100 * avg(pred) FILTER (label = 0) AS fpr_pct,
       100 * avg(1 - pred) FILTER (label = 1) AS fnr_pct
FROM banded
GROUP BY CUBE (race, sex, age_band, c_charge_degree)
HAVING n > 0
