WITH probe AS (
    SELECT DISTINCT insuree_number, date_claimed
    FROM claims c JOIN insurees USING (insuree_id)
    WHERE c.validity_to IS NULL AND insuree_number IS NOT NULL
)
SELECT *,
    coalesce((SELECT concat_ws(' ', other_names, last_name) FROM insurees i
        WHERE i.insuree_number = p.insuree_number AND validity_to IS NULL ORDER BY insuree_id LIMIT 1), '') AS full_name,
    (SELECT home_facility_id FROM insurees i
     WHERE i.insuree_number = p.insuree_number
        AND validity_from <= date_claimed AND coalesce(validity_to >= date_claimed, true)
     ORDER BY insuree_id LIMIT 1) AS home_facility_id
FROM probe p
