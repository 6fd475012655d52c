SELECT screening_id, two_year_recid, label AS two_year_recid_binary FROM audited
