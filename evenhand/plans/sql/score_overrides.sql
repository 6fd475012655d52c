WITH earliest AS (
    SELECT screening_id, edit_id, old_score FROM score_edits
    QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY edited_at, edit_id) = 1
), compared AS (
    SELECT *, coalesce(old_score BETWEEN 1 AND 10 AND decile_score BETWEEN 1 AND 10, false) AS clear
    FROM (SELECT DISTINCT screening_id, grp, decile_score, pred FROM audited)
    LEFT JOIN earliest USING (screening_id)
)
SELECT grp, count(*) AS n, count(edit_id) AS n_edited,
       count(edit_id) FILTER (NOT clear) AS n_unclear,
       count(*) FILTER (clear AND decile_score > old_score) AS n_raised,
       count(*) FILTER (clear AND decile_score < old_score) AS n_lowered,
       count(*) FILTER (clear AND old_score < 5 AND pred = 1) AS n_flags_added,
       count(*) FILTER (clear AND old_score >= 5 AND pred = 0) AS n_flags_removed,
       100 * (n_flags_added - n_flags_removed) / n AS net_flagged_pp
FROM compared
GROUP BY grp
