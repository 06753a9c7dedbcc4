WITH
-- include requests
serving AS (
    SELECT i.insuree_id, min(s.staff_id) AS staff_id
    FROM (SELECT insuree_id, unnest([village_id, family_village_id]) AS location_id FROM insurees) i
    JOIN locations l USING (location_id)
    JOIN (SELECT *, unnest(location_codes) AS village FROM staff) s ON s.village = l.code
    WHERE s.staff_role = 'officer' AND s.validity_to IS NULL AND s.phone <> ''
    GROUP BY 1
)
SELECT request_id, n.claim_uuid,
    CASE WHEN claim_id IS NULL THEN 'unknown' WHEN staff_id IS NULL THEN 'no_officer' ELSE 'prompted' END AS outcome,
    staff_id AS officer_id, phone, IF(staff_id IS NULL, NULL, requested_at::DATE) AS prompt_date
FROM (SELECT * EXCLUDE (staff_id) FROM naming) n
LEFT JOIN claims USING (claim_id)
LEFT JOIN serving USING (insuree_id)
LEFT JOIN staff USING (staff_id)
WHERE request_type = 'select_feedback'
