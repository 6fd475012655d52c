SELECT screening_id, decile_score, pred FROM audited
