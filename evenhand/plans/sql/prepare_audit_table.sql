SELECT screening_id, CASE WHEN sex IN ('Male', 'Female') THEN sex END AS sex, age, race,
       juv_fel_count, juv_misd_count, juv_other_count, priors_count, c_charge_degree,
       two_year_recid, decile_score, score_text, audited.sex AS sex_original, race AS race_original,
       CASE label WHEN 1 THEN 'Reincidió' WHEN 0 THEN 'No Reincidió' END AS two_year_recid_label,
       pred AS predicted_high_risk, label AS two_year_recid_binary
FROM audited
