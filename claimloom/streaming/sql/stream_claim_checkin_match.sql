SELECT claim_id, count(checkin_id) AS scans, min(checked_in_at) AS first_scan_at
FROM claims c LEFT JOIN checkins s ON s.insuree_id = c.insuree_id AND s.facility_id = c.facility_id
    AND checked_in_at::DATE BETWEEN date_from - 1 AND date_from
WHERE validity_to IS NULL
GROUP BY claim_id
