WITH
-- include requests
-- include forms
origin AS (
    SELECT lower(claim_uuid) AS claim_uuid, min(claim_id) AS source_id, arg_min(status, claim_id) AS status
    FROM claims GROUP BY 1
),
attempt AS (
    SELECT request_id, turn, source_id, status,
        (SELECT count(*) FROM claims WHERE restored_from_id = source_id) AS stored_restores,
        row_number() OVER (PARTITION BY source_id ORDER BY turn) AS attempt_no
    FROM form LEFT JOIN origin ON claim_uuid = lower(body ->> 'restore')
    WHERE request_type = 'create' AND readable AND (body ->> 'restore') <> ''
),
judged AS (
    SELECT *, CASE WHEN source_id IS NULL THEN 'unknown' WHEN status <> 1 THEN 'not_rejected'
        WHEN stored_restores + attempt_no > 2 THEN 'limit_reached' ELSE 'allowed' END AS outcome
    FROM attempt
)
SELECT request_id, source_id,
    IF(source_id IS NULL, NULL, stored_restores + (
        SELECT count(*) FROM judged e WHERE e.source_id = j.source_id AND e.turn < j.turn AND e.outcome = 'allowed'
    )) AS earlier_restores,
    outcome
FROM judged j
