SELECT screening_id, two_year_recid,
       CASE label WHEN 1 THEN 'Reincidió' WHEN 0 THEN 'No Reincidió' END AS two_year_recid_label
FROM audited
