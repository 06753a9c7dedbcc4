WITH
-- include requests
-- include forms
origin AS (SELECT lower(claim_uuid) AS claim_uuid, arg_min(status, claim_id) AS status FROM claims GROUP BY 1),
judged AS (
    SELECT request_id, turn, year(requested_at) - IF(strftime(requested_at, '%m-%d') >= '09-11', 7, 8) AS code_year, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN (body ->> 'restore') <> '' AND o.status IS NULL THEN 'restore_unknown'
        WHEN (body ->> 'restore') <> '' AND o.status <> 1 THEN 'restore_not_rejected'
        WHEN too_many_diagnoses THEN 'too_many_diagnoses'
        WHEN unexplained THEN 'explanation_required'
        WHEN unresolved THEN 'unknown_reference'
        WHEN over_maximum THEN 'over_maximum'
        ELSE 'created' END AS outcome
    FROM form LEFT JOIN origin o ON o.claim_uuid = lower(body ->> 'restore')
    WHERE request_type = 'create'
),
highest AS (
    SELECT split_part(code, '-', 1) AS code_year, max(right(code, 9))::BIGINT AS last_used
    FROM claims WHERE validity_to IS NULL AND code SIMILAR TO '[0-9]+-[0-9]{9}' GROUP BY 1
)
SELECT request_id, outcome,
    printf('%d-%09d', j.code_year, coalesce(last_used, 0) + row_number() OVER (PARTITION BY j.code_year ORDER BY turn)) AS code
FROM judged j LEFT JOIN highest h ON h.code_year = j.code_year::VARCHAR
WHERE outcome = 'created'
UNION ALL BY NAME
SELECT request_id, outcome FROM judged WHERE outcome <> 'created'
