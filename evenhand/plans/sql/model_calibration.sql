WITH kept AS (
    SELECT *, avg(probability - label) OVER (
        PARTITION BY model_name, grp, least(floor(10 * probability), 9)) AS bin_error
    FROM model_pairs WHERE probability BETWEEN 0 AND 1
)
SELECT model_name, grp, count(*) AS n, avg(probability) AS mean_probability,
       avg(label) AS actual_rate, avg(pow(probability - label, 2)) AS brier,
       avg(abs(bin_error)) AS calibration_error
FROM kept
GROUP BY model_name, grp
