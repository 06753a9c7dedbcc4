-- The current lines of current claims with claim, billable, patient, facility and prices. Needs visits.
derived_category AS (
    SELECT v.claim_id, substr('SDAHCOV', least(
        IF(v.inpatient, 4, 7), min(list_position(['S', 'D', 'A', 'H', 'C', 'O', 'V'], m.category))), 1) AS category
    FROM current_visit v
    LEFT JOIN claim_lines l ON l.claim_id = v.claim_id AND l.kind = 'service' AND l.validity_to IS NULL
    LEFT JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id AND m.validity_to IS NULL
    GROUP BY v.claim_id, v.inpatient
),
billed AS (
    SELECT
        l.*, coalesce(l.rejection_reason, 0) = 0 AS live, coalesce(l.qty_approved, l.qty_provided) AS quantity,
        v.status AS claim_status, v.insuree_id, v.facility_id, v.visit_type, v.target_date, v.inpatient,
        IF(l.kind = 'item', v.date_from, v.target_date) AS benefit_day, d.category,
        m.code AS billable_code, m.price AS catalogue_price, m.validity_to IS NOT NULL AS billable_closed,
        m.frequency, m.package_type, m.contents, m.manual_price, f.facility_level, i.dob,
        i.dob IS NULL OR i.dob + INTERVAL 18 YEAR <= v.target_date AS adult,
        (f.care_type = 'O' AND (v.inpatient OR m.care_type = 'I'))
            OR (f.care_type = 'I' AND m.care_type = 'O') AS care_clash,
        m.patient_mask <> 0 AND (m.patient_mask & IF(adult, 4, 8) = 0
            OR (i.sex = 'M' AND m.patient_mask & 1 = 0) OR (i.sex = 'F' AND m.patient_mask & 2 = 0)) AS excluded,
        list_filter(m.prices, lambda p: p.list_closed IS NOT TRUE
            AND p.validity_from <= v.target_date AND coalesce(p.validity_to >= v.target_date, true)
            AND p.pricelist = CASE l.kind WHEN 'item' THEN f.item_pricelist WHEN 'service' THEN f.service_pricelist
                WHEN 'lab' THEN coalesce(f.lab_pricelist, f.service_pricelist) END) AS list_entries
    FROM claim_lines l
    JOIN current_visit v ON v.claim_id = l.claim_id
    JOIN derived_category d ON d.claim_id = l.claim_id
    LEFT JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
    LEFT JOIN facilities f ON f.facility_id = v.facility_id
    LEFT JOIN insurees i ON i.insuree_id = v.insuree_id
    WHERE l.validity_to IS NULL
),
priced AS (
    SELECT
        *, coalesce(len(list_entries), 0) > 0 AS listed,
        coalesce(
            nullif((list_filter(list_entries, lambda p: p.validity_to IS NOT NULL) || list_entries)[1].price_override, 0),
            catalogue_price, 0)::DECIMAL(18, 2) AS list_price,
        coalesce(price_approved, IF(price_origin = 'claim', price_asked, list_price)) AS unit_price
    FROM billed
)
