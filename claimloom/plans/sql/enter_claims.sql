WITH
-- include requests
-- include forms
checked AS (
    SELECT *, body ->> 'code' AS claim_code, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(claim_code, '') = '' THEN 'no_code'
        WHEN length(claim_code) > 20 THEN 'long_code'
        WHEN claim_code IN (SELECT code FROM claims WHERE validity_to IS NULL) THEN 'duplicate_code'
        WHEN unresolved THEN 'unknown_reference'
        WHEN over_maximum THEN 'over_maximum'
        ELSE 'entered' END AS own_outcome
    FROM form WHERE request_type = 'enter'
),
judged AS (
    SELECT *, IF(readable AND EXISTS (
        FROM checked e WHERE e.own_outcome = 'entered' AND e.claim_code = c.claim_code AND e.turn < c.turn
    ), 'duplicate_code', own_outcome) AS outcome
    FROM checked c
)
SELECT request_id, outcome, coalesce(line_count, 0)::INT AS line_count,
    coalesce(component_count, 0)::INT AS component_count, coalesce(claimed, 0)::DECIMAL(38, 2) AS claimed
FROM judged WHERE outcome = 'entered'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged WHERE outcome <> 'entered'
