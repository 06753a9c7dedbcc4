WITH refusal AS (
    SELECT location_id, kind, billable_id, l.rejection_reason AS reason, count(*) AS line_count,
        count(DISTINCT claim_id) AS claim_count, sum(qty_provided * price_asked)::DECIMAL(38, 2) AS refused
    FROM claim_lines l JOIN claims c USING (claim_id) JOIN facilities USING (facility_id)
    WHERE l.validity_to IS NULL AND c.validity_to IS NULL AND l.rejection_reason <> 0 AND location_id IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, row_number() OVER (district ORDER BY refused DESC, kind, billable_id, reason)::INT AS row_no,
    * EXCLUDE (location_id),
    (100 * refused / nullif(sum(refused) OVER district, 0))::DECIMAL(38, 9)::DECIMAL(38, 2) AS share_pct
FROM refusal
WINDOW district AS (PARTITION BY location_id)
QUALIFY row_no <= 5
