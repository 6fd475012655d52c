WITH sorted AS (
    SELECT agency_id, decile_score,
           if(race IN ('African-American', 'Caucasian'), race, 'not_audited') AS grp,
           CASE WHEN grp = 'not_audited' THEN 1
                WHEN two_year_recid IS NULL OR two_year_recid NOT IN (0, 1) THEN 2
                WHEN sex IS NULL OR sex NOT IN ('Male', 'Female') THEN 3
                WHEN age IS NULL OR juv_fel_count IS NULL OR juv_misd_count IS NULL
                     OR juv_other_count IS NULL OR priors_count IS NULL THEN 4
                ELSE 5 END AS stage
    FROM screenings
)
SELECT agency_id, grp, count(*) AS n, count(*) FILTER (stage = 1) AS n_other_race,
       count(*) FILTER (stage = 2) AS n_bad_label, count(*) FILTER (stage = 3) AS n_bad_sex,
       count(*) FILTER (stage = 4) AS n_missing_feature, count(*) FILTER (stage = 5) AS n_valid,
       count(*) FILTER (stage = 5 AND decile_score IS NULL) AS n_valid_unscored
FROM sorted
GROUP BY agency_id, grp
