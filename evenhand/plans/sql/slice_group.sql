SELECT screening_id, race, sex, c_charge_desc, decile_score, two_year_recid
FROM screenings WHERE race = 'African-American'
