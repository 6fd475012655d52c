SELECT grp, count(known) AS n,
       100 * avg(known) FILTER (pred = 1) AS ppv_pct,
       100 * avg(1 - known) FILTER (pred = 0) AS npv_pct,
       100 * avg((known = pred)::INT) AS accuracy_pct
FROM (SELECT grp, pred, if(label IN (0, 1), label, NULL) AS known FROM audited)
GROUP BY grp
