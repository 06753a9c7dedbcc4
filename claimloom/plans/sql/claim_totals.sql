SELECT c.claim_id,
    coalesce(sum(qty_provided * coalesce(price_adjusted, price_asked)), 0)::DECIMAL(38, 2) AS adjusted,
    coalesce(sum(coalesce(qty_approved, qty_provided) * coalesce(price_approved, price_adjusted, price_asked))
        FILTER (c.status <> 1 AND l.status <> 2 AND coalesce(l.rejection_reason, 0) = 0), 0)::DECIMAL(38, 2) AS approved,
    coalesce(sum(price_valuated), 0) AS valuated
FROM claims c LEFT JOIN claim_lines l ON l.claim_id = c.claim_id AND l.validity_to IS NULL
WHERE c.validity_to IS NULL
GROUP BY c.claim_id
