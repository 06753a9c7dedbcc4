-- The payable lines of checked claims, and the limits of each claim, policy and product. Needs billed.
payable AS (
    SELECT
        l.*, p.product_id AS version_id,
        coalesce((p.ceiling_interpretation = 'stay' AND l.inpatient)
            OR (p.ceiling_interpretation = 'facility' AND l.facility_level = 'H'), false) AS hospital_visit,
        CASE l.category WHEN 'S' THEN p.max_amount_s WHEN 'D' THEN p.max_amount_d WHEN 'A' THEN p.max_amount_a
            WHEN 'H' THEN p.max_amount_h WHEN 'C' THEN p.max_amount_c END AS category_cap
    FROM priced l
    JOIN products p ON l.product_id IN (p.product_id, p.legacy_id)
        AND p.validity_from <= l.target_date AND coalesce(p.validity_to >= l.target_date, true)
    WHERE l.claim_status = 4 AND l.status = 1 AND l.live AND l.policy_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.kind, l.line_id ORDER BY p.validity_to IS NULL, p.product_id) = 1
),
product_amount AS (
    UNPIVOT (SELECT product_id AS version_id, threshold, COLUMNS('^(ded|max|extra_member|absolute_cap)_(g|ip|op)') FROM products)
    ON COLUMNS(* EXCLUDE (version_id, threshold)) INTO NAME setting VALUE amount
),
line_group AS (
    SELECT
        *,
        (SELECT count(*) FROM policy_members m WHERE m.policy_id = g.policy_id AND m.validity_to IS NULL
            AND g.target_date BETWEEN m.member_start AND m.member_expiry) AS members
    FROM (SELECT DISTINCT claim_id, policy_id, product_id, version_id, hospital_visit, insuree_id, target_date FROM payable) g
),
first_limit AS (
    SELECT
        g.*, a.amount, a.threshold,
        split_part(setting, '_', 1) AS side, split_part(setting, '_', 2) AS limit_set, split_part(setting, '_', 3) AS scope
    FROM line_group g JOIN product_amount a USING (version_id)
    WHERE side IN ('ded', 'max') AND amount <> 0 AND limit_set IN ('g', IF(hospital_visit, 'ip', 'op'))
    QUALIFY row_number() OVER (PARTITION BY claim_id, policy_id, product_id, side
        ORDER BY limit_set <> 'g', list_position(['treatment', 'insuree', 'policy'], scope)) = 1
),
posted AS (
    UNPIVOT (SELECT claim_id, policy_id, insuree_id, COLUMNS('^(ded|rem)_(g|ip|op)$') FROM claim_ledger WHERE validity_to IS NULL)
    ON COLUMNS('^(ded|rem)_') INTO NAME account VALUE amount
),
applied_limit AS (
    SELECT
        f.claim_id, f.policy_id, f.product_id, f.side, f.limit_set || '_' || f.scope AS scope,
        CASE WHEN f.side = 'ded' OR base.amount IS NULL THEN f.amount
            WHEN f.members > f.threshold AND (f.limit_set <> 'op' OR f.threshold <> 0)
                THEN least(base.amount + (f.members - f.threshold) * coalesce(extra.amount, 0), cap.amount)
            ELSE base.amount END::DECIMAL(38, 2) AS amount,
        (SELECT coalesce(sum(p.amount), 0) FROM posted p
         WHERE p.policy_id = f.policy_id AND p.claim_id <> f.claim_id
            AND p.account = IF(f.side = 'ded', 'ded_', 'rem_') || f.limit_set
            AND (f.scope = 'policy' OR (f.scope = 'insuree' AND p.insuree_id = f.insuree_id))) AS used
    FROM first_limit f
    LEFT JOIN product_amount base ON base.version_id = f.version_id AND base.amount <> 0
        AND base.setting = 'max_' || f.limit_set || '_policy'
    LEFT JOIN product_amount extra ON extra.version_id = f.version_id AND extra.setting = 'extra_member_' || f.limit_set
    LEFT JOIN product_amount cap ON cap.version_id = f.version_id AND cap.amount <> 0
        AND cap.setting = 'absolute_cap_' || f.limit_set
),
limits AS (
    SELECT
        claim_id, policy_id, product_id, version_id, hospital_visit, members,
        d.amount AS deductible, d.scope AS deductible_scope, d.used AS deductible_used,
        c.amount AS ceiling, c.scope AS ceiling_scope, c.used AS ceiling_used
    FROM line_group
    LEFT JOIN (FROM applied_limit WHERE side = 'ded') d USING (claim_id, policy_id, product_id)
    LEFT JOIN (FROM applied_limit WHERE side = 'max') c USING (claim_id, policy_id, product_id)
)
