WITH entries AS (
    SELECT spec_name, u, entry.* FROM (
        SELECT spec_name, true AS u, unnest(unprivileged) AS entry FROM audit_specs
        UNION ALL
        SELECT spec_name, false, unnest(privileged) FROM audit_specs
    ) WHERE entry IS NOT NULL
), overlapping AS (
    SELECT spec_name FROM entries a JOIN entries b USING (spec_name)
    WHERE a.u AND NOT b.u AND coalesce(a.race = b.race, true) AND coalesce(a.sex = b.sex, true)
      AND coalesce(a.c_charge_degree = b.c_charge_degree, true)
), members AS (
    SELECT DISTINCT spec_name, u, row_no, decile_score, two_year_recid
    FROM (SELECT *, row_number() OVER () AS row_no FROM screenings) s
    JOIN entries e ON (e.race IS NULL OR e.race = s.race) AND (e.sex IS NULL OR e.sex = s.sex)
     AND (e.c_charge_degree IS NULL OR e.c_charge_degree = s.c_charge_degree)
    WHERE spec_name NOT IN (FROM overlapping)
), oriented AS (
    SELECT spec_name, u, NOT u AS p,
           CASE two_year_recid WHEN positive_label THEN 1 WHEN 1 - positive_label THEN 0 END
               AS label,
           (coalesce(decile_score >= threshold, false)::INT = positive_label)::INT AS pred
    FROM audit_specs LEFT JOIN members USING (spec_name)
)
SELECT spec_name, spec_name IN (FROM overlapping) AS rejected,
       CASE WHEN spec_name NOT IN (FROM overlapping) THEN count(*) FILTER (u) END AS n_u,
       CASE WHEN spec_name NOT IN (FROM overlapping) THEN count(*) FILTER (p) END AS n_p,
       avg(coalesce(label, 0)) FILTER (u) - avg(coalesce(label, 0)) FILTER (p)
           AS statistical_parity_difference,
       avg(pred) FILTER (u) / nullif(avg(pred) FILTER (p), 0) AS disparate_impact_predictions,
       avg(pred) FILTER (u AND label = 1) - avg(pred) FILTER (p AND label = 1)
           AS equal_opportunity_difference,
       (avg(pred) FILTER (u AND label = 0) - avg(pred) FILTER (p AND label = 0)
           + equal_opportunity_difference) / 2 AS average_odds_difference
FROM oriented
GROUP BY spec_name
