WITH RECURSIVE area AS (
    SELECT location_id, location_id AS part_id FROM locations
    UNION
    SELECT a.location_id, l.location_id FROM area a JOIN locations l ON l.parent_id = a.part_id
)
SELECT location_id, count(DISTINCT part_id) AS area_size, count(DISTINCT i.insuree_id) AS residents,
    count(claim_id) AS claim_count, coalesce(sum(claimed), 0) AS claimed
FROM area
LEFT JOIN insurees i ON i.family_village_id = part_id AND i.validity_to IS NULL
LEFT JOIN claims c ON c.insuree_id = i.insuree_id AND c.validity_to IS NULL
GROUP BY location_id
