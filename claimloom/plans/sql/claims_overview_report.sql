WITH
-- include statements
listed AS (SELECT DISTINCT ON (date_claimed, insuree_number, code) * FROM stated ORDER BY claim_id)
SELECT l.kind, line_id,
    row_number() OVER (ORDER BY date_claimed, insuree_number NULLS LAST, c.code,
        l.kind = 'service', m.code NULLS LAST, line_id) AS row_no,
    claim_id, c.code, date_claimed, insuree_number, facility_code, admin_name, m.code AS billable_code,
    (qty_provided * price_asked)::DECIMAL(38, 2) AS line_claimed,
    (coalesce(qty_approved, qty_provided) * coalesce(price_approved, price_asked))::DECIMAL(38, 2) AS line_approved,
    l.remunerated AS line_paid
FROM listed c
JOIN claim_lines l USING (claim_id)
LEFT JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
WHERE l.validity_to IS NULL AND l.kind IN ('item', 'service')
