WITH ranked AS (
    SELECT *, row_number() OVER rising AS place,
           rank() OVER rising - 1 + count(*) OVER rising AS halves,
           count(*) OVER (PARTITION BY grp) AS n, count(*) OVER () AS n_both
    FROM (SELECT DISTINCT screening_id, grp, u, raw_score FROM audited WHERE isfinite(raw_score))
    WINDOW rising AS (PARTITION BY grp ORDER BY raw_score)
)
SELECT own.screening_id, own.grp, own.raw_score, own.halves / (2 * own.n) AS rank_share,
       (own.raw_score + coalesce(other.raw_score, own.raw_score)) / 2 AS repaired_score
FROM ranked AS own LEFT JOIN ranked AS other
    ON other.u = (NOT own.u)
   AND other.place = (own.halves * (own.n_both - own.n) + 2 * own.n - 1) // (2 * own.n)
