SELECT f.facility_id, count(claim_id) AS claim_count, coalesce(sum(approved), 0) AS total_approved
FROM facilities f LEFT JOIN claims c ON c.facility_id = f.facility_id AND c.validity_to IS NULL AND status = 16
GROUP BY f.facility_id
