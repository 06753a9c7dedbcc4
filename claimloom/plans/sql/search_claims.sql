SELECT claim_id, row_number() OVER (ORDER BY claimed DESC, claim_id) AS row_no, (row_no + 19) // 20 AS page_no,
    c.code, status, date_claimed, claimed
FROM claims c JOIN facilities f USING (facility_id)
WHERE c.validity_to IS NULL AND status IN (2, 4, 16, 22) AND date_claimed BETWEEN '2024-01-01' AND '2025-06-30'
    AND claimed >= 100 AND regexp_matches(c.code, '^[cC][lL][mM]') AND c.care_type = 'OPD'
    AND facility_level IN ('H', 'C')
