WITH field AS (
    SELECT c.claim_id, 0 AS section, 'Details' AS parent, 0 AS line_id,
        ['ClaimDate', 'HFCode', 'ClaimAdmin', 'ClaimCode', 'CHFID', 'StartDate', 'EndDate', 'ICDCode', 'Comment', 'Total',
            'ICDCode1', 'ICDCode2', 'ICDCode3', 'ICDCode4', 'VisitType', 'GuaranteeNo'] AS tags,
        [strftime(date_claimed, '%d/%m/%Y'), f.code, a.code, c.code, insuree_number, strftime(date_from, '%d/%m/%Y'),
            strftime(date_to, '%d/%m/%Y'), d0.code, explanation, claimed::VARCHAR,
            d1.code, d2.code, d3.code, d4.code, visit_type, guarantee] AS texts
    FROM claims c
    LEFT JOIN facilities f ON f.facility_id = c.facility_id
    LEFT JOIN staff a ON a.staff_id = c.admin_id
    LEFT JOIN insurees i ON i.insuree_id = c.insuree_id
    LEFT JOIN medical_codes d0 ON d0.kind = 'diagnosis' AND d0.code_id = diagnosis_id
    LEFT JOIN medical_codes d1 ON d1.kind = 'diagnosis' AND d1.code_id = diagnosis_1_id
    LEFT JOIN medical_codes d2 ON d2.kind = 'diagnosis' AND d2.code_id = diagnosis_2_id
    LEFT JOIN medical_codes d3 ON d3.kind = 'diagnosis' AND d3.code_id = diagnosis_3_id
    LEFT JOIN medical_codes d4 ON d4.kind = 'diagnosis' AND d4.code_id = diagnosis_4_id
    UNION ALL
    SELECT l.claim_id, section, parent, line_id, [parent || 'Code', parent || 'Price', parent || 'Quantity'],
        [m.code, nullif(price_asked, 0)::VARCHAR, qty_provided::VARCHAR]
    FROM claim_lines l
    JOIN (VALUES ('item', 1, 'Item'), ('service', 2, 'Service'), ('lab', 3, 'LabService')) k(kind, section, parent) USING (kind)
    LEFT JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
    WHERE l.validity_to IS NULL
),
section AS (
    SELECT claim_id, section, parent, string_agg('<' || parent || '>' || array_to_string([
        '<' || tags[i] || '>' || replace(replace(replace(texts[i], '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</' || tags[i] || '>'
        FOR i IN generate_series(1, len(tags)) IF texts[i] <> ''], '') || '</' || parent || '>', '' ORDER BY line_id) AS xml
    FROM field GROUP BY ALL
)
SELECT claim_id,
    '<Claim>' || string_agg(IF(section = 0, xml, '<' || parent || 's>' || xml || '</' || parent || 's>'), '' ORDER BY section)
        || '</Claim>' AS xml
FROM section
WHERE claim_id IN (SELECT claim_id FROM claims WHERE validity_to IS NULL)
GROUP BY claim_id
