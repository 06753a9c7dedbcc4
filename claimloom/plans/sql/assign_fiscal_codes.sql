WITH fiscal_year(prefix, first_day, last_day) AS (
    VALUES ('2079-080-', DATE '2022-07-17', DATE '2023-07-16'), ('2080-081-', DATE '2023-07-17', DATE '2024-07-15'),
        ('2081-082-', DATE '2024-07-16', DATE '2025-07-16'), ('2082-083-', DATE '2025-07-17', DATE '2026-07-16')
),
coded AS (
    SELECT claim_id, prefix, right(code, 9) AS digits
    FROM claims JOIN fiscal_year ON left(code, 9) = prefix
    WHERE validity_to IS NULL AND substr(code, 10) SIMILAR TO '[0-9]{9}'
)
SELECT claim_id, y.prefix || printf('%09d',
    (SELECT coalesce(max(digits)::BIGINT, 0) FROM coded WHERE prefix = y.prefix)
        + row_number() OVER (PARTITION BY y.prefix ORDER BY date_claimed, claim_id)) AS new_code
FROM claims LEFT JOIN fiscal_year y ON date_claimed BETWEEN first_day AND last_day
WHERE validity_to IS NULL AND status = 2 AND claim_id NOT IN (SELECT claim_id FROM coded)
