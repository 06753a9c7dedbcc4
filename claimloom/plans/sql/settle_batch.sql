WITH live AS (
    SELECT *, coalesce(qty_approved, qty_provided)::DECIMAL(20, 2) * coalesce(price_approved, price_adjusted, price_asked) AS worth
    FROM claim_lines WHERE validity_to IS NULL AND coalesce(rejection_reason, 0) = 0
)
SELECT c.claim_id, count(line_id) AS line_count,
    coalesce(sum(round(0.85 * worth, 2)), 0)::DECIMAL(38, 2) AS lines_remunerated,
    (0.85 * coalesce(sum(worth), 0))::DECIMAL(38, 2) AS approved,
    coalesce(sum(price_valuated), 0) AS valuated,
    coalesce(sum(worth), 0)::DECIMAL(38, 2) AS remunerated,
    16 AS status
FROM claims c LEFT JOIN live USING (claim_id)
WHERE c.validity_to IS NULL AND c.status = 8
GROUP BY c.claim_id
