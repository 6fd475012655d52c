SELECT screening_id, p::INT AS race_binary,
       CASE sex WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS sex_binary,
       age, juv_fel_count, juv_misd_count, juv_other_count, priors_count, two_year_recid,
       pred AS predicted_high_risk
FROM audited
