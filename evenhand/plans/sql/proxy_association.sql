WITH features AS (
    SELECT unnest([
        'agency_id', 'sex', 'age', 'juv_fel_count', 'juv_misd_count', 'juv_other_count',
        'priors_count', 'c_charge_degree', 'c_charge_desc'
    ]) AS feature
), listed AS (
    FROM (SELECT u, COLUMNS(* EXCLUDE u)::VARCHAR FROM audited)
    UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE u)))
), categories AS (
    SELECT feature, count(*) FILTER (u) AS n_u, count(*) FILTER (NOT u) AS n_p
    FROM listed GROUP BY feature, category
), cells AS (
    SELECT feature, unnest([n_u, n_p]) AS seen,
           unnest([share_u, 1 - share_u]) * (n_u + n_p) AS expected
    FROM categories, (SELECT nullif(nullif(avg(u::INT), 0), 1) AS share_u FROM audited)
)
SELECT feature, count(seen) // 2 AS n_values,
       sum(seen * ln(greatest(seen, 1) / expected)) / sum(seen) AS mutual_information,
       sqrt(sum(pow(seen - expected, 2) / expected) / sum(seen)) AS cramers_v
FROM features LEFT JOIN cells USING (feature)
GROUP BY feature
