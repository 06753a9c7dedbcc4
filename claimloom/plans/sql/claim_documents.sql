WITH
-- include requests
diagnosed AS (
    SELECT claim_id, list(code ORDER BY place) AS codes
    FROM (SELECT claim_id, unnest([diagnosis_id, diagnosis_1_id, diagnosis_2_id, diagnosis_3_id, diagnosis_4_id]) AS code_id,
            unnest(range(5)) AS place FROM claims)
    JOIN medical_codes USING (code_id) WHERE kind = 'diagnosis' GROUP BY claim_id
),
itemised AS (
    SELECT claim_id, list({kind: l.kind, code: m.code, qty_provided: qty_provided, price_asked: price_asked}
        ORDER BY list_position(['item', 'service', 'lab'], l.kind) NULLS LAST, l.kind, line_id) AS entries
    FROM claim_lines l LEFT JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
    WHERE l.validity_to IS NULL GROUP BY claim_id
),
returned AS (
    SELECT claim_id, list(entry.return_type ORDER BY entry.returned_at NULLS LAST, place) AS kinds
    FROM (SELECT claim_id, unnest(return_log) AS entry, generate_subscripts(return_log, 1) AS place FROM claims)
    WHERE entry.return_type IS NOT NULL GROUP BY claim_id
)
SELECT claim_id, c.code, f.code AS facility_code, concat_ws(' ', other_names, last_name) AS insuree_name,
    coalesce(codes, []) AS diagnoses, coalesce(entries, []) AS billed, coalesce(kinds, []) AS return_types,
    (SELECT arg_min(request_id, turn) FROM naming n WHERE n.claim_uuid = lower(c.claim_uuid)) AS pending_request_id
FROM claims c
LEFT JOIN facilities f USING (facility_id)
LEFT JOIN insurees USING (insuree_id)
LEFT JOIN diagnosed USING (claim_id)
LEFT JOIN itemised USING (claim_id)
LEFT JOIN returned USING (claim_id)
WHERE c.validity_to IS NULL
