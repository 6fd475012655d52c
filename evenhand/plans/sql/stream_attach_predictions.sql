SELECT model_name, grp, count(*) AS n_pairs, count(*) FILTER (m.pred = 1) AS n_flagged,
       count(*) FILTER (m.pred <> s.pred) AS n_disagree
FROM (SELECT DISTINCT * FROM audited) s
JOIN (SELECT DISTINCT * FROM predictions) m USING (screening_id)
WHERE m.pred IN (0, 1) AND scored_at BETWEEN screened_at AND screened_at + INTERVAL 24 HOURS
GROUP BY model_name, grp
