WITH ranked AS (
    SELECT agency_id, raw_score, race = 'African-American' AS u, race = 'Caucasian' AS p,
           row_number() OVER (PARTITION BY agency_id ORDER BY raw_score DESC, screening_id)
               <= (count(*) OVER (PARTITION BY agency_id) + 9) // 10 AS selected
    FROM (SELECT DISTINCT * FROM screenings WHERE agency_id IS NOT NULL AND isfinite(raw_score))
)
SELECT agency_id, count(*) AS n, count(*) FILTER (selected) AS n_selected,
       min(raw_score) FILTER (selected) AS cut_score,
       count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
       count(*) FILTER (u AND selected) AS selected_u,
       count(*) FILTER (p AND selected) AS selected_p,
       avg(selected::INT) FILTER (u) / nullif(avg(selected::INT) FILTER (p), 0) AS impact_ratio
FROM ranked
GROUP BY agency_id
