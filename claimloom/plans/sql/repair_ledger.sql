WITH due AS (
    SELECT claim_id, policy_id, coalesce(sum(deducted), 0) AS due_deducted, coalesce(sum(price_valuated), 0) AS due_paid
    FROM claim_lines
    WHERE status = 1 AND validity_to IS NULL AND coalesce(rejection_reason, 0) = 0 AND policy_id IS NOT NULL
        AND claim_id IN (SELECT claim_id FROM claims WHERE validity_to IS NULL AND status IN (16, 23))
    GROUP BY ALL
),
posted AS (
    SELECT claim_id, policy_id, count(*) AS row_count, coalesce(sum(ded_g), 0) AS deducted, coalesce(sum(rem_g), 0) AS paid
    FROM claim_ledger
    WHERE validity_to IS NULL AND claim_id IN (SELECT claim_id FROM claims WHERE validity_to IS NULL AND status IN (1, 16, 23))
    GROUP BY ALL
)
SELECT claim_id, policy_id,
    CASE WHEN row_count IS NULL THEN 'insert' WHEN due_paid IS NULL THEN 'remove' ELSE 'replace' END AS correction,
    coalesce(row_count, 0) AS postings, due_deducted, due_paid,
    coalesce(deducted, 0) AS posted_deducted, coalesce(paid, 0) AS posted_paid
FROM due FULL JOIN posted USING (claim_id, policy_id)
WHERE (row_count = 1 AND deducted = due_deducted AND paid = due_paid) IS NOT TRUE
