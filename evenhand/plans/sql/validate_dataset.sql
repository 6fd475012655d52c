WITH latest AS (
    SELECT screening_id, pred FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY screening_id ORDER BY scored_at DESC, prediction_id DESC) = 1
), wide AS (
    SELECT count(*) FILTER (race IS NULL) AS null_group,
           count(*) FILTER (two_year_recid IS NULL) AS null_label,
           count(*) FILTER (two_year_recid NOT IN (0, 1)) AS non_binary_label,
           count(*) FILTER (pred IS NULL) AS null_pred,
           count(*) FILTER (pred NOT IN (0, 1)) AS non_binary_pred,
           count(*) FILTER (decile_score IS NULL) AS null_score,
           count(*) FILTER (
               sex IS NULL OR sex NOT IN ('Male', 'Female') OR age IS NULL OR priors_count IS NULL
               OR juv_fel_count IS NULL OR juv_misd_count IS NULL OR juv_other_count IS NULL
           ) AS null_feature
    FROM screenings LEFT JOIN latest USING (screening_id)
)
SELECT rule, n_violations FROM wide UNPIVOT (n_violations FOR rule IN (COLUMNS(*)))
