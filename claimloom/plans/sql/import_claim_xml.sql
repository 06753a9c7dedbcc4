-- Reads the compact XML that facilities send; a document that is cut off counts as malformed.
WITH
-- include requests
element AS (
    SELECT request_id, split_part(found, '>', 1) AS tag,
        replace(replace(replace(split_part(found, '>', 2), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS text
    FROM (SELECT request_id, unnest(regexp_extract_all(payload, '<(\w+>[^<]+)</', 1)) AS found
          FROM request WHERE request_type = 'xml')
),
document AS (
    SELECT
        r.request_id, r.turn, r.payload,
        max(text) FILTER (tag = 'HFCode') AS facility_code, max(text) FILTER (tag = 'ClaimCode') AS claim_code,
        max(text) FILTER (tag = 'CHFID') AS card, max(text) FILTER (tag = 'ICDCode') AS diagnosis_code,
        max(text) FILTER (tag = 'ClaimAdmin') AS admin_code, count(*) FILTER (tag = 'ClaimDate') AS filing_dates,
        try_strptime(max(text) FILTER (tag = 'StartDate'), '%d/%m/%Y')::DATE AS first_day,
        try_strptime(max(text) FILTER (tag = 'EndDate'), '%d/%m/%Y')::DATE AS last_day,
        try_cast(max(text) FILTER (tag = 'Total') AS DECIMAL(18, 2)) AS total,
        len(regexp_extract_all(r.payload, '<(Item|Service|LabService)>'))::INT AS entries,
        count(*) FILTER (tag IN ('ItemCode', 'ServiceCode', 'LabServiceCode')) AS codes,
        count(*) FILTER (tag LIKE '%Quantity') AS quantities,
        bool_or((tag LIKE '%Date' AND try_strptime(text, '%d/%m/%Y') IS NULL)
            OR (tag SIMILAR TO '.*(Price|Quantity)' AND try_cast(text AS DECIMAL(18, 2)) IS NULL)) AS mistyped,
        bool_or(tag = 'ItemCode' AND m.code IS NULL) AS unknown_item,
        bool_or(tag LIKE '%ServiceCode' AND m.code IS NULL) AS unknown_service
    FROM request r
    LEFT JOIN element e USING (request_id)
    LEFT JOIN (SELECT DISTINCT kind, code FROM medical_codes WHERE validity_to IS NULL) m ON m.code = e.text
        AND m.kind = CASE tag WHEN 'ItemCode' THEN 'item' WHEN 'ServiceCode' THEN 'service' WHEN 'LabServiceCode' THEN 'lab' END
    WHERE r.request_type = 'xml'
    GROUP BY r.request_id, r.turn, r.payload
),
resolved AS (
    SELECT
        *,
        (SELECT min(facility_id) FROM facilities WHERE validity_to IS NULL AND code = facility_code) AS facility_id,
        (SELECT min(insuree_id) FROM insurees WHERE validity_to IS NULL AND insuree_number = card) AS insuree_id
    FROM document
),
checked AS (
    SELECT *, CASE
        WHEN (payload LIKE '<Claim>%</Claim>' AND NOT mistyped AND filing_dates = 1 AND codes = entries
            AND quantities = entries AND facility_code || claim_code || card || diagnosis_code || first_day || total <> '')
            IS NOT TRUE THEN -1
        WHEN facility_id IS NULL THEN 1
        WHEN claim_code IN (SELECT code FROM claims WHERE validity_to IS NULL) THEN 2
        WHEN insuree_id IS NULL THEN 3
        WHEN last_day < first_day THEN 4
        WHEN NOT EXISTS (FROM medical_codes WHERE validity_to IS NULL AND kind = 'diagnosis' AND code = diagnosis_code) THEN 5
        WHEN total = 0 THEN 6
        WHEN unknown_item THEN 7
        WHEN unknown_service THEN 8
        WHEN admin_code IS NOT NULL
            AND NOT EXISTS (FROM staff WHERE validity_to IS NULL AND staff_role = 'admin' AND code = admin_code) THEN 9
        ELSE 0 END AS own_error
    FROM resolved
),
judged AS (
    SELECT *, IF(own_error NOT IN (-1, 1)
        AND EXISTS (FROM checked e WHERE e.own_error = 0 AND e.claim_code = c.claim_code AND e.turn < c.turn), 2, own_error) AS error_code
    FROM checked c
)
SELECT request_id, error_code, claim_code AS code, insuree_id, facility_id, first_day AS date_from, entries AS line_count, total AS claimed
FROM judged WHERE error_code = 0
UNION ALL BY NAME
SELECT request_id, error_code FROM judged WHERE error_code <> 0
