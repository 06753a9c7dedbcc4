SELECT d.insuree_id, alert_date, count(*) AS scans, count(DISTINCT facility_id) AS facility_count
FROM (SELECT DISTINCT insuree_id, checked_in_at::DATE AS alert_date FROM checkins) d
JOIN checkins s ON s.insuree_id = d.insuree_id AND s.checked_in_at::DATE BETWEEN alert_date - 30 AND alert_date
GROUP BY ALL
HAVING count(*) >= 3
