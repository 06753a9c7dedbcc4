WITH
-- include visits
-- include billed
unclassified AS (SELECT claim_id, target_date, inpatient FROM current_visit WHERE category IS NULL)
SELECT * FROM unclassified JOIN derived_category USING (claim_id)
