WITH bill AS (
    SELECT claim_id, list((kind, billable_id, qty_provided) ORDER BY kind, billable_id, qty_provided) AS entries
    FROM claim_lines WHERE validity_to IS NULL GROUP BY claim_id
)
SELECT claim_id, first_value(claim_id) OVER (same ORDER BY date_claimed, claim_id) AS original_id,
    (count(*) OVER same)::INT AS group_size, claimed
FROM claims JOIN bill USING (claim_id)
WHERE validity_to IS NULL AND status <> 1
WINDOW same AS (PARTITION BY insuree_id, facility_id, diagnosis_id, date_from, coalesce(date_to, date_from), entries)
QUALIFY claim_id <> original_id
