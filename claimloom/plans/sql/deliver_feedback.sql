WITH
-- include requests
answer AS (
    SELECT DISTINCT ON (claim_id) * FROM naming
    WHERE request_type = 'feedback' AND body IS NOT NULL AND claim_id IS NOT NULL ORDER BY turn DESC
)
SELECT claim_id, 'kept' AS outcome, feedback.*, feedback_status
FROM claims ANTI JOIN answer USING (claim_id)
WHERE validity_to IS NULL AND feedback IS NOT NULL
UNION ALL
SELECT claim_id, IF(feedback IS NULL, 'inserted', 'replaced'), body ->> 'officer_code',
    (body ->> 'care_rendered')::BOOLEAN, (body ->> 'payment_asked')::BOOLEAN, (body ->> 'drug_prescribed')::BOOLEAN,
    (body ->> 'drug_received')::BOOLEAN, (body ->> 'assessment')::INT, requested_at, 8
FROM answer JOIN claims USING (claim_id)
