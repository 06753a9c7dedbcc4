WITH
-- include requests
asked AS (
    SELECT n.request_id, n.claim_uuid, c.claim_id, c.validity_to,
        row_number() OVER same_uuid AS attempt_no, first_value(requested_at) OVER same_uuid AS first_asked_at
    FROM naming n
    LEFT JOIN (SELECT DISTINCT ON (lower(claim_uuid)) * FROM claims ORDER BY claim_id) c ON lower(c.claim_uuid) = n.claim_uuid
    WHERE request_type = 'delete'
    WINDOW same_uuid AS (PARTITION BY n.claim_uuid ORDER BY turn)
)
SELECT request_id, claim_uuid, claim_id,
    CASE WHEN claim_id IS NULL THEN 'unknown'
        WHEN validity_to IS NOT NULL OR attempt_no > 1 THEN 'already_closed' ELSE 'deleted' END AS outcome,
    IF(claim_id IS NULL, NULL, coalesce(validity_to, first_asked_at)) AS closed_at
FROM asked
