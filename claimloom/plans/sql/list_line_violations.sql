WITH
-- include visits
-- include billed
entered AS (FROM priced WHERE claim_status = 2 AND live)
SELECT kind, line_id, 1 AS reason, claim_id FROM entered WHERE billable_closed
UNION ALL SELECT kind, line_id, 2, claim_id FROM entered WHERE NOT listed
UNION ALL SELECT kind, line_id, 10, claim_id FROM entered WHERE care_clash
UNION ALL SELECT kind, line_id, 4, claim_id FROM entered WHERE excluded
