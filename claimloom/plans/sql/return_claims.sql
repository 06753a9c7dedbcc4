WITH RECURSIVE
-- include requests
-- include workflow
judged AS (
    SELECT *, try_cast(body ->> 'status' AS INT) AS asked,
        CASE WHEN asked IS NULL THEN 'unreadable' WHEN claim_id IS NULL THEN 'unknown' END AS refusal
    FROM naming WHERE request_type IN ('return', 'resubmit')
),
tried AS (FROM judged WHERE refusal IS NULL),
-- include replay
replayed AS (FROM judged LEFT JOIN replay USING (request_id, claim_id))
SELECT request_id, r.claim_uuid, 'moved' AS outcome, to_status AS return_type,
    IF(request_type = 'resubmit', 0, (body ->> 'predefined_reason')::INT) AS predefined_reason,
    body ->> 'reason' AS reason, requested_at AS returned_at,
    (coalesce(list_count(return_log), 0) + row_number() OVER (PARTITION BY claim_id ORDER BY turn))::INT AS log_length
FROM replayed r JOIN claims USING (claim_id) WHERE moved
UNION ALL BY NAME
SELECT request_id, claim_uuid, coalesce(refusal, 'illegal') AS outcome FROM replayed WHERE moved IS NOT TRUE
