SELECT screening_id, race AS grp, two_year_recid AS label,
       prediction_id, model_name, probability, pred
FROM screenings LEFT JOIN predictions USING (screening_id)
QUALIFY row_number() OVER (
    PARTITION BY screening_id ORDER BY scored_at DESC, prediction_id DESC) = 1
