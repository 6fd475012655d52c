SELECT screening_id, sex, race, sex AS sex_original, race AS race_original FROM audited
