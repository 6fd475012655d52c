WITH relative AS (
    SELECT b / nullif(avg(b) OVER (), 0) AS own,
           avg(b) OVER (PARTITION BY grp) / nullif(avg(b) OVER (), 0) AS shared
    FROM (SELECT grp, pred - label + 1 AS b FROM audited WHERE label IN (0, 1))
)
SELECT 1 AS alpha, avg(if(own = 0, 0, own * ln(own))) AS total_index,
       avg(if(shared = 0, 0, shared * ln(shared))) AS between_index
FROM relative
UNION ALL
SELECT 2, avg(own * own - 1) / 2, avg(shared * shared - 1) / 2 FROM relative
