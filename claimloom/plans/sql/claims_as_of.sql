SELECT coalesce(legacy_id, c.claim_id) AS claim_id, c.claim_id AS version_id,
    status, code, facility_id, date_claimed, claimed, approved
FROM claims c
WHERE validity_from <= '2025-06-30' AND coalesce(validity_to >= '2025-06-30', true)
QUALIFY row_number() OVER (PARTITION BY coalesce(legacy_id, c.claim_id) ORDER BY validity_to NULLS LAST, c.claim_id) = 1
