WITH settled AS (
    SELECT *, (SELECT sum(l.remunerated) FROM claim_lines l
        WHERE l.claim_id = c.claim_id AND c.status IN (16, 23)
            AND l.status = 1 AND l.validity_to IS NULL AND coalesce(l.rejection_reason, 0) = 0) AS line_total
    FROM claims c WHERE validity_to IS NULL
)
SELECT facility_id, l.parent_id AS region_id, count(*) AS claim_count, count(DISTINCT insuree_id) AS patients,
    coalesce(sum(claimed), 0) AS claimed,
    (100 * count(*) FILTER (status = 1) / count(*))::DECIMAL(38, 9)::DECIMAL(38, 2) AS rejected_pct,
    coalesce(sum(line_total), 0) AS paid, median(date_processed - date_claimed) AS median_days,
    rank() OVER (PARTITION BY l.parent_id ORDER BY paid DESC)::INT AS paid_rank
FROM settled JOIN facilities f USING (facility_id) LEFT JOIN locations l USING (location_id)
WHERE f.validity_to IS NULL
GROUP BY facility_id, l.parent_id
