SELECT claim_id, list_sort(list(DISTINCT m.code)) AS matched_codes
FROM claims c
JOIN claim_lines l USING (claim_id)
JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
WHERE c.validity_to IS NULL AND coalesce(list_count(attachments), 0) = 0
    AND m.kind || ' ' || m.code SIMILAR TO 'item I000[1-9]|service S000[1-3]|lab L000[1-9]'
GROUP BY claim_id
HAVING count(DISTINCT l.kind) = 3
