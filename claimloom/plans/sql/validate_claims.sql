WITH
-- include visits
-- include billed
-- include benefits
-- include candidates
-- include eligibility
found AS (
    SELECT kind, line_id, bool_or(waiting) AS waiting,
        max(count_reason) FILTER (kind = 'service' AND max_no >= 0 AND used_claims >= max_no AND used_claims >= 1) AS count_reason,
        bool_or(max_qty >= 0 AND used_quantity >= max_qty AND used_quantity + quantity > max_qty) AS used_up
    FROM candidate GROUP BY kind, line_id
),
entered AS (
    SELECT *, frequency <> 0 AND EXISTS (
        FROM claim_lines h JOIN visit v USING (claim_id)
        WHERE v.insuree_id = l.insuree_id AND v.status > 2 AND h.kind = l.kind AND h.billable_id = l.billable_id
            AND h.status = 1 AND h.validity_to IS NULL AND coalesce(h.rejection_reason, 0) = 0
            AND l.target_date - v.target_date BETWEEN 0 AND l.frequency) AS repeated
    FROM priced l WHERE claim_status = 2
)
SELECT l.kind, l.line_id, l.claim_id, CASE
    WHEN filed_early THEN 9
    WHEN insuree_closed OR uninsured THEN 7
    WHEN rejection_reason <> 0 THEN rejection_reason
    WHEN billable_closed THEN 1
    WHEN NOT listed THEN 2
    WHEN care_clash THEN 10
    WHEN l.kind = 'service' AND repeated THEN 5
    WHEN excluded THEN 4
    WHEN repeated THEN 5
    WHEN f.line_id IS NULL THEN 3
    WHEN count_reason IS NOT NULL THEN count_reason
    WHEN used_up THEN 16
    WHEN waiting THEN 17
    ELSE 0 END AS reason
FROM entered l
JOIN eligibility USING (claim_id)
LEFT JOIN found f ON f.kind = l.kind AND f.line_id = l.line_id
