WITH RECURSIVE
-- include requests
-- include workflow
judged AS (
    SELECT *, try_cast(body ->> 'status' AS INT) AS asked, CASE
        WHEN asked IS NULL THEN 'unreadable'
        WHEN asked = 1 AND coalesce(body ->> 'rejection_code', '0') = '0' THEN 'code_required'
        WHEN claim_id IS NULL THEN 'unknown' END AS refusal
    FROM naming WHERE request_type = 'change_status'
),
tried AS (FROM judged WHERE refusal IS NULL),
-- include replay
replayed AS (FROM judged LEFT JOIN replay USING (request_id, claim_id))
SELECT request_id, claim_uuid, coalesce(refusal, IF(moved, 'moved', 'illegal')) AS outcome, from_status, to_status
FROM replayed
