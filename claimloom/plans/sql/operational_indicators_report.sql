WITH region AS (SELECT location_id AS region_id FROM locations WHERE validity_to IS NULL AND location_type = 'R'),
reported AS (
    SELECT l.*, l.validity_to IS NULL AND p.validity_to IS NULL AS usable
    FROM claim_lines l LEFT JOIN products p USING (product_id) WHERE kind IN ('item', 'service')
),
counted AS (
    SELECT region_id, month(date_from)::INT AS month_no, c.facility_id, c.claim_id, c.status,
        (SELECT product_id FROM reported r WHERE r.claim_id = c.claim_id AND product_id IS NOT NULL
         ORDER BY kind, line_id LIMIT 1) AS product_id,
        (SELECT sum(r.remunerated) FROM reported r WHERE r.claim_id = c.claim_id AND r.status = 1 AND c.status = 16) AS paid
    FROM claims c
    JOIN insurees i ON i.insuree_id = c.insuree_id AND i.validity_to IS NULL
    JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
    JOIN locations d ON d.location_id = f.location_id AND d.validity_to IS NULL
    JOIN region ON region_id = d.parent_id
    WHERE c.validity_to IS NULL AND year(date_from) = 2024
        AND c.claim_id NOT IN (SELECT claim_id FROM reported GROUP BY claim_id, kind HAVING NOT bool_or(usable))
),
at_grain AS (
    SELECT 'product' AS grain, * FROM counted WHERE product_id IS NOT NULL
    UNION ALL BY NAME SELECT 'facility' AS grain, * EXCLUDE (product_id) FROM counted
    UNION ALL BY NAME SELECT 'month' AS grain, * EXCLUDE (product_id, facility_id) FROM counted
    UNION ALL BY NAME SELECT 'month' AS grain, region_id, unnest(range(1, 13))::INT AS month_no FROM region
    UNION ALL BY NAME SELECT 'region' AS grain, * EXCLUDE (product_id, facility_id, month_no) FROM counted
    UNION ALL BY NAME SELECT 'region' AS grain, region_id FROM region
)
SELECT region_id, month_no, facility_id, product_id, grain,
    count(claim_id) AS claim_count, count(*) FILTER (status = 1) AS rejected, coalesce(sum(paid), 0) AS paid
FROM at_grain GROUP BY ALL
