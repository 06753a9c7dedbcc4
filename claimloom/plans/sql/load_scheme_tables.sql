WITH link (table_name, column_name) AS (
    VALUES
        ('claims', 'insuree_id'), ('claims', 'facility_id'), ('claims', 'admin_id'),
        ('claims', 'diagnosis_id'), ('claims', 'legacy_id'), ('claim_lines', 'claim_id'),
        ('claim_lines', 'billable_id'), ('claim_lines', 'product_id'), ('claim_ledger', 'claim_id'),
        ('claim_ledger', 'insuree_id'), ('policy_members', 'insuree_id'), ('policy_members', 'product_id'),
        ('insurees', 'home_facility_id'), ('insurees', 'family_village_id'), ('checkins', 'insuree_id'),
        ('facilities', 'location_id'), ('locations', 'parent_id'), ('staff', 'facility_id')
),
pointer (table_name, column_name, wanted, found, closed_at) AS (
    SELECT 'claims', 'insuree_id', s.insuree_id, t.insuree_id, t.validity_to
    FROM claims s LEFT JOIN insurees t ON t.insuree_id = s.insuree_id
    UNION ALL SELECT 'claims', 'facility_id', s.facility_id, t.facility_id, t.validity_to
    FROM claims s LEFT JOIN facilities t ON t.facility_id = s.facility_id
    UNION ALL SELECT 'claims', 'admin_id', s.admin_id, t.staff_id, t.validity_to
    FROM claims s LEFT JOIN staff t ON t.staff_id = s.admin_id
    UNION ALL SELECT 'claims', 'diagnosis_id', s.diagnosis_id, t.code_id, t.validity_to
    FROM claims s LEFT JOIN medical_codes t ON t.code_id = s.diagnosis_id AND t.kind = 'diagnosis'
    UNION ALL SELECT 'claims', 'legacy_id', s.legacy_id, t.claim_id, t.validity_to
    FROM claims s LEFT JOIN claims t ON t.claim_id = s.legacy_id
    UNION ALL SELECT 'claim_lines', 'claim_id', s.claim_id, t.claim_id, t.validity_to
    FROM claim_lines s LEFT JOIN claims t ON t.claim_id = s.claim_id
    UNION ALL SELECT 'claim_lines', 'billable_id', s.billable_id, t.code_id, t.validity_to
    FROM claim_lines s LEFT JOIN medical_codes t ON t.code_id = s.billable_id AND t.kind = s.kind
    UNION ALL SELECT 'claim_lines', 'product_id', s.product_id, t.product_id, t.validity_to
    FROM claim_lines s LEFT JOIN products t ON t.product_id = s.product_id
    UNION ALL SELECT 'claim_ledger', 'claim_id', s.claim_id, t.claim_id, t.validity_to
    FROM claim_ledger s LEFT JOIN claims t ON t.claim_id = s.claim_id
    UNION ALL SELECT 'claim_ledger', 'insuree_id', s.insuree_id, t.insuree_id, t.validity_to
    FROM claim_ledger s LEFT JOIN insurees t ON t.insuree_id = s.insuree_id
    UNION ALL SELECT 'policy_members', 'insuree_id', s.insuree_id, t.insuree_id, t.validity_to
    FROM policy_members s LEFT JOIN insurees t ON t.insuree_id = s.insuree_id
    UNION ALL SELECT 'policy_members', 'product_id', s.product_id, t.product_id, t.validity_to
    FROM policy_members s LEFT JOIN products t ON t.product_id = s.product_id
    UNION ALL SELECT 'insurees', 'home_facility_id', s.home_facility_id, t.facility_id, t.validity_to
    FROM insurees s LEFT JOIN facilities t ON t.facility_id = s.home_facility_id
    UNION ALL SELECT 'insurees', 'family_village_id', s.family_village_id, t.location_id, t.validity_to
    FROM insurees s LEFT JOIN locations t ON t.location_id = s.family_village_id
    UNION ALL SELECT 'checkins', 'insuree_id', s.insuree_id, t.insuree_id, t.validity_to
    FROM checkins s LEFT JOIN insurees t ON t.insuree_id = s.insuree_id
    UNION ALL SELECT 'facilities', 'location_id', s.location_id, t.location_id, t.validity_to
    FROM facilities s LEFT JOIN locations t ON t.location_id = s.location_id
    UNION ALL SELECT 'locations', 'parent_id', s.parent_id, t.location_id, t.validity_to
    FROM locations s LEFT JOIN locations t ON t.location_id = s.parent_id
    UNION ALL SELECT 'staff', 'facility_id', s.facility_id, t.facility_id, t.validity_to
    FROM staff s LEFT JOIN facilities t ON t.facility_id = s.facility_id
)
SELECT link.*, count(p.table_name) AS row_count, count(p.table_name) - count(wanted) AS unset,
    count(found) - count(closed_at) AS to_current, count(closed_at) AS to_closed, count(wanted) - count(found) AS broken
FROM link LEFT JOIN pointer p USING (table_name, column_name)
GROUP BY ALL
