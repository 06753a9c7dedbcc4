WITH
-- include visits
-- include billed
-- include benefits
-- include candidates
entered AS (SELECT kind, line_id FROM billed WHERE claim_status = 2 AND live)
SELECT kind, line_id, count(membership_id)::INT AS candidates,
    first(policy_id ORDER BY policy_start + to_months(coalesce(waiting_months, 0)), policy_id) AS first_policy_id,
    CASE WHEN candidates = 0 THEN 3 WHEN bool_or(waiting) THEN 17 ELSE 0 END AS reason,
    max(waits_until) FILTER (waiting) AS waiting_until
FROM entered LEFT JOIN candidate USING (kind, line_id)
GROUP BY kind, line_id
