-- The lines of entered claims under each membership that could pay them. Needs billed and benefits.
candidate_terms AS (
    SELECT
        b.kind, b.line_id, b.claim_id, b.insuree_id, b.billable_id, b.live, b.quantity, b.category,
        pm.membership_id, pm.policy_id, pm.policy_start,
        pm.member_start AS cover_start, least(pm.member_expiry, pm.policy_expiry) AS cover_end,
        b.dob IS NULL OR b.dob + INTERVAL 18 YEAR <= b.benefit_day AS of_age,
        IF(of_age, t.waiting_adult, t.waiting_child) AS waiting_months,
        IF(of_age, t.max_qty_adult, t.max_qty_child) AS max_qty,
        (pm.member_start + to_months(waiting_months))::DATE AS waits_until,
        (pm.policy_stage = 'N' OR pm.member_start > pm.policy_start) AND b.benefit_day < waits_until AS waiting,
        CASE b.category WHEN 'H' THEN p.max_no_h WHEN 'V' THEN p.max_no_v WHEN 'C' THEN p.max_no_c
            WHEN 'S' THEN p.max_no_s WHEN 'D' THEN p.max_no_d WHEN 'A' THEN p.max_no_a END AS max_no,
        CASE b.category WHEN 'H' THEN 11 WHEN 'V' THEN 12 WHEN 'C' THEN 13
            WHEN 'S' THEN 14 WHEN 'D' THEN 15 WHEN 'A' THEN 19 END AS count_reason
    FROM billed b
    JOIN insurees i ON i.insuree_id = b.insuree_id AND i.validity_to IS NULL
    JOIN policy_members pm ON pm.insuree_id = i.insuree_id AND pm.family_id = i.family_id
    JOIN products p ON p.product_id = pm.product_id
    JOIN benefit t ON t.product_id = p.product_id AND t.kind = b.kind AND t.code = b.billable_code
    WHERE b.claim_status = 2 AND pm.validity_to IS NULL AND pm.policy_status IN (2, 8)
        AND b.benefit_day BETWEEN pm.policy_start AND pm.policy_expiry
        AND b.benefit_day BETWEEN pm.member_start AND pm.member_expiry
),
candidate AS (
    SELECT
        c.*,
        (SELECT coalesce(sum(h.quantity), 0) FROM billed h
         WHERE h.insuree_id = c.insuree_id AND h.kind = c.kind AND h.billable_id = c.billable_id AND h.live
            AND h.claim_status > 2 AND h.target_date BETWEEN c.cover_start AND c.cover_end) AS used_quantity,
        (SELECT count(*) FROM current_visit h
         WHERE h.insuree_id = c.insuree_id AND coalesce(h.category, 'V') = c.category
            AND h.status > 2 AND h.target_date BETWEEN c.cover_start AND c.cover_end) AS used_claims
    FROM candidate_terms c
)
