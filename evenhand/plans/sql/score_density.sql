WITH scores AS (
    SELECT grp, label, decile_score::DOUBLE AS score
    FROM audited WHERE label IN (0, 1) AND decile_score IS NOT NULL
), curves AS (
    SELECT grp, label, stddev_samp(score) * pow(count(*), -0.2) AS h,
           min(score) - 2 * h AS low, max(score) + 2 * h AS high
    FROM scores GROUP BY grp, label HAVING min(score) < max(score)
), grid AS (
    SELECT *, low + (high - low) * grid_index / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS grid_index FROM curves)
), sums AS (
    SELECT grp, label, grid_index, x,
           avg(exp(-pow((x - score) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS height
    FROM grid JOIN scores USING (grp, label)
    GROUP BY grp, label, grid_index, x, h
)
SELECT grp, label, grid_index, x, if(height < 1e-300, 0, height) AS density FROM sums
