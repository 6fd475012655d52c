SELECT screening_id, grp, label, pred,
       CASE label WHEN 1 THEN if(pred = 1, 'tp', 'fn') WHEN 0 THEN if(pred = 1, 'fp', 'tn') END
           AS cell
FROM audited
