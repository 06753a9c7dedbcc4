WITH RECURSIVE restored AS (FROM claims WHERE validity_to IS NULL AND restored_from_id IS NOT NULL),
walk AS (
    SELECT claim_id, claim_id AS reached, restored_from_id AS link, [claim_id] AS seen FROM restored
    UNION ALL
    SELECT w.claim_id, c.claim_id, c.restored_from_id, list_append(seen, c.claim_id)
    FROM walk w JOIN claims c ON c.claim_id = w.link WHERE NOT list_contains(seen, c.claim_id)
),
ended AS (FROM walk w WHERE NOT EXISTS (FROM claims c WHERE c.claim_id = w.link))
SELECT r.claim_id, reached AS root_id, (len(seen) - 1)::INT AS depth,
    (r.claimed - root.claimed)::DECIMAL(38, 2) AS claimed_change,
    (r.date_claimed - root.date_claimed)::INT AS days_since_root
FROM restored r LEFT JOIN ended e ON e.claim_id = r.claim_id LEFT JOIN claims root ON root.claim_id = reached
