-- Every claim row with its target date, whether it is a stay, and its Ethiopian period.
visit AS (
    SELECT
        * EXCLUDE (n, r),
        coalesce(date_to, date_from) AS target_date,
        coalesce(date_to, date_from) <> date_from AS inpatient,
        (4 * (n // 1461) + r // 365 - r // 1460)::INT AS period_year,
        ((r % 365 + 365 * (r // 1460)) // 30 + 1)::INT AS period_month
    FROM (SELECT *, validity_from::DATE - DATE '1970-01-01' + 716732 AS n, n % 1461 AS r FROM claims)
),
current_visit AS (SELECT * FROM visit WHERE validity_to IS NULL),
placed_visit AS (
    SELECT v.*, f.location_id, f.facility_level
    FROM current_visit v JOIN facilities f ON f.facility_id = v.facility_id AND f.validity_to IS NULL
)
