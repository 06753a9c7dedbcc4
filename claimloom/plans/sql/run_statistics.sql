WITH
-- include requests
run AS (SELECT request_id FROM request WHERE request_type IN ('submit', 'process', 'change_status'))
SELECT request_id, count(DISTINCT claim_id) AS submitted,
    count(DISTINCT claim_id) FILTER (c.status = 4) AS checked,
    count(DISTINCT claim_id) FILTER (c.status = 8) AS processed,
    count(DISTINCT claim_id) FILTER (c.status = 16) AS valuated,
    count(DISTINCT claim_id) FILTER (c.status = 1) AS rejected,
    count(DISTINCT claim_id) FILTER (c.status = 22) AS flagged,
    count(*) FILTER (kind = 'item' AND l.status = 1) AS items_passed,
    count(*) FILTER (kind = 'item' AND l.status = 2) AS items_rejected,
    count(*) FILTER (kind = 'service' AND l.status = 1) AS services_passed,
    count(*) FILTER (kind = 'service' AND l.status = 2) AS services_rejected,
    count(*) FILTER (kind = 'lab' AND l.status = 1) AS labs_passed,
    count(*) FILTER (kind = 'lab' AND l.status = 2) AS labs_rejected
FROM run LEFT JOIN naming USING (request_id) LEFT JOIN claims c USING (claim_id) LEFT JOIN claim_lines l USING (claim_id)
GROUP BY request_id
