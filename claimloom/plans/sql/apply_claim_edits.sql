WITH
-- include requests
-- include forms
judged AS (
    SELECT n.request_id, n.claim_uuid, n.claim_id, n.turn, c.code, f.body, f.line_count, coalesce(f.line_nos, []) AS numbers,
        CASE WHEN NOT readable THEN 'unreadable'
            WHEN n.claim_id IS NULL THEN 'unknown'
            WHEN c.status NOT IN (2, 4, 17, 18) THEN 'not_editable'
            WHEN too_many_diagnoses OR unexplained OR unresolved OR over_maximum
                OR NOT list_has_all(coalesce(s.stored_numbers, []), numbers) THEN 'invalid'
            ELSE 'applied' END AS outcome
    FROM naming n
    JOIN form f USING (request_id)
    LEFT JOIN claims c ON c.claim_id = n.claim_id
    LEFT JOIN (SELECT claim_id, list(kind || ' ' || line_no) AS stored_numbers FROM claim_lines GROUP BY 1) s ON s.claim_id = n.claim_id
    WHERE n.request_type = 'update'
),
applied AS (
    SELECT *, lag(numbers) OVER earlier AS numbers_before, lag(lines_added, 1, 0) OVER earlier AS added_before
    FROM (SELECT *, (coalesce(line_count, 0) - len(numbers))::INT AS lines_added FROM judged WHERE outcome = 'applied')
    WINDOW earlier AS (PARTITION BY claim_id ORDER BY turn)
)
SELECT request_id, claim_uuid, outcome, code, try_cast(body ->> 'date_to' AS DATE) AS date_to,
    (SELECT count(*) FROM claim_lines l WHERE l.claim_id = a.claim_id AND list_contains(numbers, l.kind || ' ' || l.line_no))::INT AS lines_kept,
    lines_added,
    (added_before + (
        SELECT count(*) FROM claim_lines l
        WHERE l.claim_id = a.claim_id AND list_contains(numbers, l.kind || ' ' || l.line_no) IS NOT TRUE
            AND IF(numbers_before IS NULL, l.validity_to IS NULL, list_contains(numbers_before, l.kind || ' ' || l.line_no))
    ))::INT AS lines_closed
FROM applied a
UNION ALL BY NAME
SELECT request_id, claim_uuid, outcome FROM judged WHERE outcome <> 'applied'
