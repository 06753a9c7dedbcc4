WITH RECURSIVE
-- include visits
-- include billed
-- include benefits
-- include limits
charge AS (
    SELECT l.kind, line_id, claim_id, policy_id, l.product_id, category_cap,
        row_number() OVER (PARTITION BY claim_id, policy_id, l.product_id
            ORDER BY list_position(['item', 'service', 'lab'], l.kind) NULLS LAST, l.kind, line_id) AS place,
        IF(qty_approved <> 0, qty_approved, qty_provided) AS paid_quantity,
        greatest(trunc(paid_quantity * unit_price), 0)::DECIMAL(24, 4) AS gross,
        IF(limitation = 'F' AND limitation_value > 0, least(gross, greatest(paid_quantity, 0) * limitation_value), gross) AS amount,
        IF(limitation = 'C' AND limitation_value > 0, limitation_value, 100) * 0.01 AS covered_share,
        coalesce(IF(adult, exclusion_adult, exclusion_child) IN ('B', IF(hospital_visit, 'H', 'N')), false) AS exempt
    FROM payable l LEFT JOIN benefit t ON t.product_id = l.product_id AND t.kind = l.kind AND t.code = l.billable_code
),
walk AS (
    SELECT claim_id, policy_id, product_id, 0::BIGINT AS place,
        0::DECIMAL(24, 4) AS deducted, 0::DECIMAL(30, 8) AS covered, 0::DECIMAL(30, 8) AS capped, 0::DECIMAL(30, 8) AS paid,
        IF(deductible > 0, greatest(deductible - deductible_used, 0), 0)::DECIMAL(24, 4) AS deductible_left,
        0::DECIMAL(30, 8) AS cap_used,
        IF(ceiling > 0, greatest(ceiling - ceiling_used, 0), NULL)::DECIMAL(30, 8) AS ceiling_left
    FROM limits
    UNION ALL
    SELECT c.claim_id, c.policy_id, c.product_id, c.place,
        least(amount, deductible_left)::DECIMAL(24, 4) AS now_deducted,
        ((amount - now_deducted) * covered_share)::DECIMAL(30, 8) AS now_covered,
        IF(category_cap > 0, least(now_covered, category_cap - cap_used), now_covered) AS now_capped,
        IF(exempt, now_capped, least(now_capped, ceiling_left)) AS now_paid,
        deductible_left - now_deducted, cap_used + now_capped, ceiling_left - IF(exempt, 0, now_paid)
    FROM walk w JOIN charge c
        ON c.claim_id = w.claim_id AND c.policy_id = w.policy_id AND c.product_id = w.product_id AND c.place = w.place + 1
)
SELECT kind, line_id, claim_id, gross::DECIMAL(38, 2) AS gross, deducted::DECIMAL(38, 2) AS deducted,
    (covered - capped)::DECIMAL(38, 2) AS over_category, (capped - paid)::DECIMAL(38, 2) AS over_ceiling,
    paid::DECIMAL(38, 2) AS paid
FROM charge JOIN walk USING (claim_id, policy_id, product_id, place)
