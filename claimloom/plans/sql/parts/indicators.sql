-- The seven dashboard indicators. Needs visits.
placed_line AS (
    SELECT v.location_id, location_name, period_year, period_month, l.*, m.code_name, m.item_type
    FROM placed_visit v
    JOIN locations USING (location_id)
    JOIN claim_lines l ON l.claim_id = v.claim_id AND l.validity_to IS NULL
    JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id AND m.validity_to IS NULL
),
active_insuree AS (
    SELECT insuree_id, family_id, family_village_id AS location_id FROM insurees
    WHERE validity_to IS NULL AND status = 'AC' AND family_id IS NOT NULL AND family_closed IS NOT TRUE
),
facility_visits AS (SELECT location_id, count(*) AS visits FROM placed_visit WHERE status IN (2, 4, 8) GROUP BY ALL),
claim_outcomes AS (
    SELECT location_id, facility_level, period_year, period_month,
        count(remunerated) FILTER (status = 8) AS paid_count,
        coalesce(sum(remunerated) FILTER (status = 8), 0) AS paid_amount,
        count(*) FILTER (status = 16 AND remunerated IS NULL) AS outstanding_count,
        coalesce(sum(approved) FILTER (status = 16 AND remunerated IS NULL), 0) AS outstanding_amount,
        count(*) FILTER (status = 1) AS rejected_count,
        coalesce(sum(claimed) FILTER (status = 1), 0) AS rejected_amount
    FROM placed_visit GROUP BY ALL
),
referred_patients AS (
    SELECT location_id, period_year, period_month, count(DISTINCT insuree_id) AS patients,
        count(DISTINCT insuree_id) FILTER (refer_from_id IS NOT NULL) AS referred,
        (100 * referred / patients)::DECIMAL(38, 9)::DECIMAL(38, 2) AS referred_pct
    FROM placed_visit WHERE date_to IS NOT NULL GROUP BY 1, 2, 3
),
medicines_per_encounter AS (
    SELECT location_id, period_year, period_month, location_name, count(DISTINCT claim_id) AS encounters,
        count(*) AS medicines, (medicines / encounters)::DECIMAL(38, 9)::DECIMAL(38, 2) AS average
    FROM placed_line WHERE kind = 'item' AND item_type = 'D' GROUP BY 1, 2, 3, 4
),
top_billables AS (
    SELECT row_number() OVER (ORDER BY location_name NULLS LAST, total_cost DESC,
        location_id, period_year, period_month, kind, billable_id)::INT AS row_no, *
    FROM (
        SELECT location_id, location_name, period_year, period_month, kind, billable_id, code_name AS billable_name,
            count(*) AS frequency, sum(qty_provided) AS total_quantity, sum(price_asked) AS total_price,
            sum(qty_provided * price_asked)::DECIMAL(38, 2) AS total_cost
        FROM placed_line WHERE kind IN ('item', 'service') GROUP BY ALL)
    QUALIFY row_no <= 10
),
member_utilization_rate AS (
    SELECT location_id, period_year, period_month, count(DISTINCT insuree_id) AS visitors, members,
        (100 * visitors / members)::DECIMAL(38, 9)::DECIMAL(38, 2) AS utilization_pct
    FROM current_visit
    JOIN active_insuree USING (insuree_id)
    JOIN (
        SELECT location_id, count(DISTINCT (a.insuree_id, policy_id)) AS members
        FROM active_insuree a JOIN policy_members m USING (family_id)
        WHERE m.validity_to IS NULL AND policy_status = 2 GROUP BY location_id
    ) USING (location_id)
    GROUP BY location_id, period_year, period_month, members
),
contracted_facilities AS (
    SELECT l.code AS location_code, arg_min_null(location_name, l.location_id) AS location_name,
        count(DISTINCT facility_id) AS facility_count
    FROM (SELECT facility_id, unnest(contracts) AS agreed FROM facilities WHERE validity_to IS NULL)
    JOIN locations l ON l.code = agreed.location_code
    WHERE agreed.end_date >= '2025-09-01' GROUP BY l.code
)
