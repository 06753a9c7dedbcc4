WITH
-- include workflow
waiting AS (SELECT claim_id FROM claims WHERE status IN (19, 20))
SELECT * FROM flag JOIN waiting USING (claim_id)
