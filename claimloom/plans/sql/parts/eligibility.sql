-- What is wrong with each entered claim as a whole. Needs visits.
eligibility AS (
    SELECT
        v.claim_id, v.date_claimed < v.date_from AS filed_early,
        EXISTS (FROM insurees i WHERE i.insuree_id = v.insuree_id AND i.validity_to IS NOT NULL) AS insuree_closed,
        NOT EXISTS (FROM policy_members m WHERE m.insuree_id = v.insuree_id AND (
            (m.validity_from <= v.target_date AND coalesce(m.validity_to >= v.target_date, true)
                AND m.policy_status IN (2, 8) AND v.target_date BETWEEN m.policy_start AND m.policy_expiry
                AND v.target_date BETWEEN m.member_start AND m.member_expiry)
            OR (m.validity_to IS NULL AND m.member_start <= v.date_from AND m.member_expiry >= v.target_date)
        )) AS uninsured
    FROM current_visit v WHERE v.status = 2
)
