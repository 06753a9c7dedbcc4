WITH asked AS (
    SELECT unnest(statuses) AS status, generate_subscripts(statuses, 1)::INT AS row_no
    FROM (SELECT [19, 20, 4, 22, 17, 18, 21, 2, 3] AS statuses)
)
SELECT a.status, row_no, count(claim_id) AS claim_count
FROM asked a LEFT JOIN claims c
    ON c.status = a.status AND validity_to IS NULL AND date_claimed >= '2024-01-01' AND care_type = 'OPD'
GROUP BY ALL
