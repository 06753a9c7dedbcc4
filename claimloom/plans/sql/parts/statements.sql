-- The claims that statements for the default period draw on.
stated AS (
    SELECT c.*, i.insuree_number, i.insuree_id IS NOT NULL AND i.validity_to IS NULL AS insuree_current,
        f.code AS facility_code, a.last_name AS admin_name
    FROM claims c
    JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
    LEFT JOIN staff a ON a.staff_id = c.admin_id
    LEFT JOIN insurees i ON i.insuree_id = c.insuree_id
    WHERE c.validity_to IS NULL AND a.validity_to IS NULL
        AND (c.date_from BETWEEN '2023-07-01' AND '2025-06-30' OR c.date_to BETWEEN '2023-07-01' AND '2025-06-30')
)
