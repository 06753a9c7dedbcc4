-- The claim's status before and after each row of "tried", one request at a time. Needs workflow.
step AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY turn) AS step_no FROM tried),
replay AS (
    SELECT claim_id, 0::BIGINT AS step_no, NULL::BIGINT AS request_id, status AS from_status, status AS to_status, false AS moved
    FROM claims
    UNION ALL
    SELECT s.claim_id, s.step_no, s.request_id, r.to_status,
        CASE WHEN m.to_status IS NULL THEN r.to_status
            WHEN s.request_type = 'change_status' AND s.asked = 4 THEN f.next_status ELSE s.asked END,
        m.to_status IS NOT NULL
    FROM replay r
    JOIN step s ON s.claim_id = r.claim_id AND s.step_no = r.step_no + 1
    JOIN flag f ON f.claim_id = s.claim_id
    LEFT JOIN legal_move m ON m.from_status = r.to_status AND m.to_status = s.asked
)
