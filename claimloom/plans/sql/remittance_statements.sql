WITH line AS (
    SELECT c.facility_id, date_trunc('month', c.date_claimed)::DATE AS month_start, c.claim_id,
        l.status = 1 AND coalesce(l.rejection_reason, 0) = 0 AND c.status <> 1 AS accepted,
        qty_provided::DECIMAL(38, 2) AS provided, coalesce(nullif(qty_approved, 0), qty_provided)::DECIMAL(38, 2) AS counted,
        price_asked, coalesce(price_approved, price_adjusted, price_asked) AS price, deducted, ceiling_excess, l.remunerated
    FROM claims c LEFT JOIN claim_lines l ON l.claim_id = c.claim_id AND l.validity_to IS NULL
    WHERE c.validity_to IS NULL AND c.status IN (1, 16, 23)
),
statement AS (
    SELECT facility_id, month_start, count(DISTINCT claim_id) AS claim_count,
        round(coalesce(sum(provided * price_asked), 0), 2) AS asked,
        round(coalesce(sum(provided * price_asked) FILTER (NOT accepted), 0), 2) AS refused,
        round(coalesce(sum((provided - counted) * price_asked) FILTER (accepted), 0), 2) AS quantity_cut,
        round(coalesce(sum(counted * (price_asked - price)) FILTER (accepted), 0), 2) AS price_cut,
        coalesce(sum(deducted) FILTER (accepted), 0) AS deducted,
        coalesce(sum(ceiling_excess) FILTER (accepted), 0) AS over_ceiling,
        coalesce(sum(remunerated) FILTER (accepted), 0) AS paid
    FROM line GROUP BY 1, 2
)
SELECT * EXCLUDE (paid), asked - refused - quantity_cut - price_cut - deducted - over_ceiling - paid AS other_share, paid
FROM statement
