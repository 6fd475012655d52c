SELECT sex, age, race, juv_fel_count, juv_misd_count, juv_other_count, priors_count,
       c_charge_degree, two_year_recid, decile_score, score_text
FROM screenings
