WITH
-- include statements
listed AS (
    SELECT DISTINCT ON (insuree_id, date_claimed, code) *,
        (SELECT sum(l.remunerated) FROM claim_lines l
         WHERE l.claim_id = s.claim_id AND l.validity_to IS NULL AND kind IN ('item', 'service')) AS paid
    FROM stated s WHERE insuree_current ORDER BY claim_id
)
SELECT insuree_id, insuree_number, list(code ORDER BY date_claimed, code) AS claim_codes, count(*) AS claim_count,
    coalesce(sum(claimed), 0) AS claimed, coalesce(sum(approved), 0) AS approved,
    coalesce(sum(valuated), 0) AS valuated, coalesce(sum(paid), 0) AS paid
FROM listed GROUP BY insuree_id, insuree_number
