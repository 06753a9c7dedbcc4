WITH
-- include visits
-- include billed
-- include benefits
entered AS (FROM billed WHERE claim_status = 2 AND live),
offer AS (
    SELECT l.kind, l.line_id, m.product_id, m.policy_id, t.price_origin,
        CASE l.visit_type WHEN 'E' THEN limitation_e WHEN 'R' THEN limitation_r ELSE limitation_o END AS terms,
        coalesce(CASE l.visit_type WHEN 'E' THEN IF(adult, limit_adult_e, limit_child_e)
            WHEN 'R' THEN IF(adult, limit_adult_r, limit_child_r) ELSE IF(adult, limit_adult_o, limit_child_o) END, 0) AS amount
    FROM entered l
    JOIN policy_members m ON m.insuree_id = l.insuree_id
    JOIN products p ON p.product_id = m.product_id AND p.validity_to IS NULL
    JOIN benefit t ON t.product_id = p.product_id AND t.kind = l.kind AND t.code = l.billable_code
    WHERE m.validity_from <= target_date AND coalesce(m.validity_to >= target_date, true) AND policy_status IN (2, 8)
        AND target_date BETWEEN policy_start AND policy_expiry AND target_date BETWEEN member_start AND member_expiry
    QUALIFY row_number() OVER (PARTITION BY l.kind, l.line_id, terms ORDER BY amount DESC, m.product_id, m.policy_id) = 1
),
winner AS (
    SELECT l.kind, l.line_id, coalesce(nullif(price_approved, 0), nullif(price_adjusted, 0), price_asked) AS price,
        IF(c.terms IS NULL OR f.amount = 0 OR f.amount > price OR f.amount > price * c.amount * 0.01, 'F', 'C') AS terms
    FROM entered l
    LEFT JOIN offer c ON c.kind = l.kind AND c.line_id = l.line_id AND c.terms = 'C'
    LEFT JOIN offer f ON f.kind = l.kind AND f.line_id = l.line_id AND f.terms = 'F'
)
SELECT kind, line_id, product_id, policy_id, price_origin, o.terms AS limitation, amount AS limitation_value,
    IF(o.terms IS NULL, 3, 0) AS reason
FROM winner LEFT JOIN offer o USING (kind, line_id, terms)
