WITH standing AS (
    SELECT DISTINCT ON (month_end, coalesce(legacy_id, claim_id)) *
    FROM (SELECT last_day(unnest(generate_series(DATE '2023-01-01', DATE '2025-08-01', INTERVAL 1 MONTH))) AS month_end)
    JOIN claims ON validity_from <= month_end AND coalesce(validity_to >= month_end, true)
    ORDER BY validity_to NULLS LAST, claim_id
)
SELECT month_end, status, count(*) AS claim_count, coalesce(sum(claimed), 0) AS claimed,
    count(*) FILTER (month_end - date_claimed > 90) AS over_90_days
FROM standing GROUP BY ALL
