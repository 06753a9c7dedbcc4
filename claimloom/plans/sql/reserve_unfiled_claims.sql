WITH bill AS (
    SELECT l.parent_id AS region_id, date_trunc('month', date_from)::DATE AS care_month, claimed,
        greatest(date_diff('month', date_from, date_claimed), 0) AS lag, date_diff('month', date_from, DATE '2025-08-31') AS age
    FROM claims c LEFT JOIN facilities f USING (facility_id) LEFT JOIN locations l USING (location_id)
    WHERE c.validity_to IS NULL AND status <> 1 AND claimed > 0 AND greatest(date_from, date_claimed) <= DATE '2025-08-31'
),
step AS (
    SELECT b.region_id, k, coalesce(sum(claimed) FILTER (lag <= k + 1) / sum(claimed) FILTER (lag <= k), 1) AS factor
    FROM bill b JOIN (SELECT DISTINCT lag - 1 AS k FROM bill WHERE lag > 0) ON age > k
    GROUP BY 1, 2
)
SELECT * EXCLUDE (age),
    (SELECT coalesce(product(factor), 1) FROM step s WHERE s.region_id IS NOT DISTINCT FROM m.region_id AND k >= age) AS development,
    filed * (SELECT coalesce(product(factor), 1) FROM step s WHERE s.region_id IS NOT DISTINCT FROM m.region_id AND k >= age) AS expected
FROM (SELECT region_id, care_month, age, count(*) AS claim_count, sum(claimed) AS filed FROM bill GROUP BY 1, 2, 3) m
