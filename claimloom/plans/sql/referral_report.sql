WITH counted AS (FROM facilities WHERE validity_to IS NULL AND location_id IN (SELECT location_id FROM locations)),
filed AS (
    SELECT c.facility_id, visit_type, home_facility_id, coalesce(date_to <> date_from, false) AS inpatient
    FROM claims c
    SEMI JOIN counted USING (facility_id)
    LEFT JOIN insurees i ON i.insuree_id = c.insuree_id AND i.validity_to IS NULL
    WHERE c.validity_to IS NULL AND date_claimed BETWEEN '2023-07-01' AND '2025-06-30'
),
referral AS (FROM filed WHERE visit_type = 'R' AND facility_id <> home_facility_id)
SELECT facility_id, concat(code, ' - ', facility_name) AS facility,
    (SELECT nullif(count(*), 0) FROM filed WHERE facility_id = f.facility_id) AS total_claims,
    (SELECT nullif(count(*), 0) FROM referral WHERE home_facility_id = f.facility_id AND NOT inpatient) AS referrals_op,
    (SELECT nullif(count(*), 0) FROM referral WHERE home_facility_id = f.facility_id AND inpatient) AS referrals_ip
FROM counted f WHERE facility_level IN ('D', 'C')
