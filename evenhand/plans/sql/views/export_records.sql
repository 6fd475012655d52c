-- The well-formed records of the exports, typed.
SELECT try_cast(f[1] AS INT) AS id, f[2] AS name, f[3] AS screening_date, f[4] AS sex,
       try_cast(f[5] AS INT) AS age, f[6] AS race, try_cast(f[7] AS INT) AS juv_fel_count,
       try_cast(f[8] AS INT) AS decile_score, try_cast(f[9] AS INT) AS juv_misd_count,
       try_cast(f[10] AS INT) AS juv_other_count, try_cast(f[11] AS INT) AS priors_count,
       f[12] AS c_charge_degree, f[13] AS c_charge_desc, try_cast(f[14] AS INT) AS decile_score_1,
       f[15] AS score_text, try_cast(f[16] AS INT) AS two_year_recid
FROM export_lines
WHERE reason IS NULL
