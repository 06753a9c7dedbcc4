WITH
-- include visits
-- include eligibility
dated AS (FROM eligibility WHERE NOT filed_early)
SELECT claim_id, 9 AS error_code, 9 AS line_reason FROM eligibility WHERE filed_early
UNION ALL SELECT claim_id, 7, 7 FROM dated WHERE insuree_closed
UNION ALL SELECT claim_id, 21, 7 FROM dated WHERE uninsured
