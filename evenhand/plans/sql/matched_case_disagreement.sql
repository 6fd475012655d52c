WITH cases AS (SELECT DISTINCT * FROM audited WHERE decile_score IS NOT NULL)
SELECT agency_id, count(*) AS n_pairs,
       count(*) FILTER (a.pred > b.pred) AS n_u_only, count(*) FILTER (a.pred < b.pred) AS n_p_only,
       avg(a.decile_score::BIGINT - b.decile_score) AS mean_score_gap
FROM cases a JOIN cases b USING (
    agency_id, sex, age, juv_fel_count, juv_misd_count, juv_other_count, priors_count,
    c_charge_degree
)
WHERE a.u AND b.p
GROUP BY agency_id
