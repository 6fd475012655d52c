WITH names AS (
    SELECT unnest(range(1, 17))::INT AS column_no, unnest([
        'id', 'name', 'screening_date', 'sex', 'age', 'race', 'juv_fel_count', 'decile_score',
        'juv_misd_count', 'juv_other_count', 'priors_count', 'c_charge_degree', 'c_charge_desc',
        'decile_score_1', 'score_text', 'two_year_recid'
    ]) AS column_name
), fields AS (
    SELECT generate_subscripts(f, 1) AS place, unnest(f) AS field
    FROM export_lines WHERE len(f) = 16
)
SELECT column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double' ELSE 'string' END AS dtype,
       dtype <> 'string' AS is_numeric,
       count(place) - count(field) AS n_null
FROM names LEFT JOIN fields ON place = column_no
GROUP BY column_no, column_name
