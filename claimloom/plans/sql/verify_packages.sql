WITH
-- include visits
-- include billed
-- include packages
itemised AS (FROM packaged WHERE kind = 'service' AND package_type = 'P')
SELECT line_id, item_difference, service_difference, wrong_quantities,
    item_difference = 0 AND service_difference = 0 AND wrong_quantities = 0 AS verified
FROM itemised
