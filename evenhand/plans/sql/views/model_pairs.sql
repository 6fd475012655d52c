-- Each labelled audited screening, once, with each model's latest prediction.
SELECT model_name, probability, latest.pred, cases.pred AS current_pred, grp, u, p, label
FROM (SELECT DISTINCT screening_id, grp, u, p, label, pred FROM audited) AS cases
JOIN (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY screening_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
) AS latest USING (screening_id)
WHERE label IN (0, 1)
