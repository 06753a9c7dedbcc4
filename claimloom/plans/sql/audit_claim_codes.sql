SELECT claim_id, code,
    CASE WHEN code = '' THEN 'no_code' WHEN length(code) > 20 THEN 'long_code'
        WHEN row_number() OVER (same_code ORDER BY claim_id) > 1 THEN 'duplicate_code' END AS problem,
    min(claim_id) OVER same_code AS first_holder_id, count(*) OVER same_code AS holders
FROM claims WHERE validity_to IS NULL
WINDOW same_code AS (PARTITION BY code)
QUALIFY problem IS NOT NULL
