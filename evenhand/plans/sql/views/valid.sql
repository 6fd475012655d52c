-- The audited screenings that pass validation.
SELECT *
FROM audited
WHERE sex IN ('Male', 'Female') AND label IN (0, 1) AND age IS NOT NULL
  AND juv_fel_count IS NOT NULL AND juv_misd_count IS NOT NULL
  AND juv_other_count IS NOT NULL AND priors_count IS NOT NULL
