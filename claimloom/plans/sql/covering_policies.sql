SELECT DISTINCT ON (claim_id, policy_id)
    claim_id, policy_id, product_id, member_start AS cover_start, least(member_expiry, policy_expiry) AS cover_end
FROM (SELECT claim_id, insuree_id, coalesce(date_to, date_from) AS target_date FROM claims WHERE validity_to IS NULL)
JOIN policy_members USING (insuree_id)
WHERE validity_from <= target_date AND coalesce(validity_to >= target_date, true) AND policy_status IN (2, 8)
    AND target_date BETWEEN policy_start AND policy_expiry AND target_date BETWEEN member_start AND member_expiry
ORDER BY membership_id
