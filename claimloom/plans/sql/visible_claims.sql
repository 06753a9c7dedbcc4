WITH located AS (
    SELECT c.*, l.code AS district
    FROM claims c
    LEFT JOIN facilities f USING (facility_id)
    LEFT JOIN locations l ON l.location_id = f.location_id AND l.location_type = 'D'
    WHERE c.validity_to IS NULL AND c.status <> 23
)
SELECT staff_id, count(claim_id) AS claim_count, count(DISTINCT c.facility_id) AS facility_count,
    coalesce(sum(claimed), 0) AS claimed
FROM staff s LEFT JOIN located c ON list_contains(statuses, c.status) AND CASE
    WHEN staff_role <> 'user' THEN staff_role = 'technical'
    WHEN s.facility_id IS NOT NULL THEN c.facility_id = s.facility_id
    ELSE list_contains(location_codes, district) END
WHERE s.validity_to IS NULL AND staff_role IN ('user', 'technical', 'anonymous')
GROUP BY staff_id
