SELECT
    c.claim_id AS source_id,
    coalesce(c.legacy_id, c.claim_id) AS claim_id,
    row_number() OVER (PARTITION BY coalesce(c.legacy_id, c.claim_id)
        ORDER BY c.validity_from, c.validity_to NULLS LAST, c.claim_id)::INT AS version,
    c.status, c.validity_from, c.validity_to,
    (SELECT count(*) FROM claim_lines l WHERE l.claim_id = c.claim_id AND kind = 'item') AS item_lines,
    (SELECT count(*) FROM claim_lines l WHERE l.claim_id = c.claim_id AND kind = 'service') AS service_lines,
    (SELECT count(*) FROM claim_lines l WHERE l.claim_id = c.claim_id AND kind = 'lab') AS lab_lines
FROM claims c
