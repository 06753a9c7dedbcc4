WITH
-- include visits
-- include billed
-- include limits
SELECT * FROM limits
