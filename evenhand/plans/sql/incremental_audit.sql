SELECT agency_id, grp, date_trunc('month', screened_at)::DATE AS month_start, count(*) AS n,
       count(*) FILTER (label = 1 AND pred = 1) AS tp,
       count(*) FILTER (label = 0 AND pred = 1) AS fp,
       count(*) FILTER (label = 0 AND pred = 0) AS tn,
       count(*) FILTER (label = 1 AND pred = 0) AS fn
FROM audited
GROUP BY agency_id, grp, month_start
