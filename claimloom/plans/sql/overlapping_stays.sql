WITH care AS (
    SELECT *, coalesce(date_to, date_from) AS target_date
    FROM claims WHERE validity_to IS NULL AND status <> 1 AND target_date >= date_from
)
SELECT c.claim_id, count(*) AS conflicts, first(s.claim_id ORDER BY s.date_from, s.claim_id) AS stay_id
FROM care c JOIN care s ON s.insuree_id = c.insuree_id AND s.facility_id <> c.facility_id
WHERE s.date_to > s.date_from AND c.date_from < s.date_to AND c.target_date > s.date_from
GROUP BY c.claim_id
