WITH negatives AS (
    SELECT u, p, pred, [
        'agency_id=' || agency_id, 'sex=' || sex, 'age=' || age, 'priors_count=' || priors_count,
        'c_charge_degree=' || c_charge_degree, 'charge=' || lower(trim(c_charge_desc, ' '))
    ] AS conditions, unnest([mask FOR mask IN range(1, 64) IF bit_count(mask) <= 3]) AS subset
    FROM audited WHERE label = 0
), chosen AS (
    SELECT *, [conditions[i + 1] FOR i IN range(6) IF (subset >> i) & 1 = 1] AS fixed FROM negatives
), subgroups AS (
    SELECT array_to_string(fixed, ' & ') AS subgroup,
           count(*) FILTER (u) AS n_u, count(*) FILTER (p) AS n_p,
           100 * (avg(pred) FILTER (u) - avg(pred) FILTER (p)) AS fpr_gap_pp
    FROM chosen WHERE list_count(fixed) = len(fixed)
    GROUP BY fixed HAVING n_u >= 30 AND n_p >= 30
)
SELECT row_number() OVER (ORDER BY round(fpr_gap_pp, 9) DESC, subgroup)::INT AS place, *
FROM subgroups
QUALIFY place <= 50
