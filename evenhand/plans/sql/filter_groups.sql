SELECT screening_id, race FROM audited
