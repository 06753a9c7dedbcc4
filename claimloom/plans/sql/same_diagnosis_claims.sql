SELECT claim_id, insuree_number, m.code AS diagnosis_code,
    row_number() OVER (pair ORDER BY date_claimed, claim_id)::INT AS visit_no,
    visit_no = count(*) OVER pair AS is_latest
FROM claims c
JOIN insurees i USING (insuree_id)
JOIN medical_codes m ON m.kind = 'diagnosis' AND m.code_id = c.diagnosis_id
WHERE c.validity_to IS NULL AND i.validity_to IS NULL AND m.validity_to IS NULL AND insuree_number IS NOT NULL
WINDOW pair AS (PARTITION BY insuree_number, m.code)
QUALIFY bool_or(c.status = 2) OVER pair
