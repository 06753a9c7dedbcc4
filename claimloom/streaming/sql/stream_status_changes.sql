WITH RECURSIVE
-- include requests
-- include workflow
tried AS (
    SELECT *, IF(request_type = 'change_status' AND coalesce(body ->> 'rejection_code', '0') = '0',
        nullif(wanted, 1), wanted) AS asked
    FROM (SELECT *, try_cast(body ->> 'status' AS INT) AS wanted FROM naming)
    WHERE request_type IN ('change_status', 'return', 'resubmit') AND wanted IS NOT NULL AND claim_id IS NOT NULL
),
-- include replay
SELECT claim_id, arg_max(to_status, step_no) AS status, (count(*) FILTER (moved))::INT AS moves,
    (count(*) FILTER (NOT moved))::INT AS refused, max(requested_at) FILTER (moved) AS last_moved_at
FROM replay JOIN request USING (request_id)
GROUP BY claim_id
