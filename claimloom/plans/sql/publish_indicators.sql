WITH
-- include visits
-- include indicators
SELECT 'facility_visits' AS dataset, count(*) AS row_count FROM facility_visits
UNION ALL SELECT 'claim_outcomes', count(*) FROM claim_outcomes
UNION ALL SELECT 'referred_patients', count(*) FROM referred_patients
UNION ALL SELECT 'medicines_per_encounter', count(*) FROM medicines_per_encounter
UNION ALL SELECT 'top_billables', count(*) FROM top_billables
UNION ALL SELECT 'member_utilization_rate', count(*) FROM member_utilization_rate
UNION ALL SELECT 'contracted_facilities', count(*) FROM contracted_facilities
