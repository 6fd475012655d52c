-- An unknown label is settled to agree with the decision for the low bounds, and against it for
-- the high ones.
WITH settled AS (
    SELECT grp, pred, label IS NULL OR label NOT IN (0, 1) AS is_unknown,
           if(is_unknown, pred, label) AS best, if(is_unknown, 1 - pred, label) AS worst
    FROM audited
)
SELECT grp, count(*) FILTER (is_unknown AND pred = 1) AS unknown_flagged,
       count(*) FILTER (is_unknown AND pred = 0) AS unknown_unflagged,
       100 * avg(pred) FILTER (best = 0) AS fpr_low_pct,
       100 * avg(pred) FILTER (worst = 0) AS fpr_high_pct,
       100 * avg(1 - pred) FILTER (best = 1) AS fnr_low_pct,
       100 * avg(1 - pred) FILTER (worst = 1) AS fnr_high_pct
FROM settled
GROUP BY grp
