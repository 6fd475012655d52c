SELECT 'outcome_by_race' AS name, 2 * count(DISTINCT race) AS n_rows
FROM audited WHERE label IN (0, 1)
UNION ALL
SELECT 'outcome_by_sex', 2 * count(DISTINCT sex)
FROM audited WHERE label IN (0, 1) AND sex IN ('Male', 'Female')
UNION ALL
SELECT 'actual_vs_predicted', count(DISTINCT race) FROM audited
UNION ALL
SELECT 'confusion_pct', 4 * count(DISTINCT race) FROM audited
UNION ALL
SELECT 'score_distribution', 100 * count(*) FROM (
    SELECT race FROM audited WHERE label IN (0, 1)
    GROUP BY race, label HAVING count(DISTINCT decile_score) > 1
)
