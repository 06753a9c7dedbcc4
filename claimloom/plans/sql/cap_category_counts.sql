WITH
-- include visits
-- include billed
-- include benefits
-- include candidates
capped AS (FROM candidate WHERE live AND kind = 'service' AND max_no >= 0)
SELECT DISTINCT claim_id, membership_id, category, max_no, used_claims AS used,
    IF(used_claims > 0 AND used_claims >= max_no, count_reason, 0) AS reason
FROM capped
