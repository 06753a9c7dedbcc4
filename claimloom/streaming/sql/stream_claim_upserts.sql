WITH
-- include visits
winner AS (
    SELECT DISTINCT ON (coalesce(legacy_id, claim_id)) * FROM visit
    ORDER BY validity_to DESC NULLS FIRST, claim_id DESC
)
SELECT location_id, period_year, period_month, status, count(*) AS claim_count,
    coalesce(sum(claimed), 0) AS claimed, coalesce(sum(approved), 0) AS approved
FROM winner w JOIN facilities f USING (facility_id)
WHERE f.validity_to IS NULL AND (w.validity_to IS NULL OR legacy_id IS NOT NULL)
GROUP BY ALL
