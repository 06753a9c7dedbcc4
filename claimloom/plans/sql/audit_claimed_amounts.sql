WITH
-- include visits
-- include billed
audited AS (
    SELECT v.claim_id, v.claimed, coalesce(sum(CASE
        WHEN kind = 'service' AND manual_price THEN catalogue_price
        WHEN kind = 'service' AND list_count(components) > 0 THEN list_sum([c.qty_provided * c.price_asked FOR c IN components])::DECIMAL(18, 2)
        ELSE IF(qty_approved <> 0, qty_approved, qty_provided)
            * coalesce(nullif(price_approved, 0), nullif(price_adjusted, 0), price_asked) END), 0)::DECIMAL(38, 2) AS recomputed
    FROM current_visit v LEFT JOIN billed USING (claim_id)
    GROUP BY ALL
)
SELECT *, claimed - recomputed AS difference FROM audited WHERE claimed IS NULL OR abs(claimed - recomputed) > 0.05
