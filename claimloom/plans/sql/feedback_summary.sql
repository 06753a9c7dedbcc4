SELECT facility_id, count(*) AS responses,
    avg(feedback.assessment)::DECIMAL(38, 9)::DECIMAL(38, 2) AS mean_assessment,
    avg(100 * feedback.care_rendered::INT)::DECIMAL(38, 9)::DECIMAL(38, 2) AS care_rendered_pct,
    avg(100 * feedback.payment_asked::INT)::DECIMAL(38, 9)::DECIMAL(38, 2) AS payment_asked_pct,
    count(*) FILTER (NOT feedback.drug_received AND claim_id IN (
        SELECT claim_id FROM claim_lines l JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
        WHERE l.kind = 'item' AND item_type = 'D' AND l.validity_to IS NULL AND coalesce(l.rejection_reason, 0) = 0
    )) AS drugs_not_received
FROM claims WHERE validity_to IS NULL AND feedback IS NOT NULL
GROUP BY facility_id
