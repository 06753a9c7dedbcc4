WITH
-- include visits
-- include indicators
SELECT * FROM claim_outcomes
