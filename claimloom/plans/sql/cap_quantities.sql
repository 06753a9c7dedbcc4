WITH
-- include visits
-- include billed
-- include benefits
-- include candidates
limited AS (SELECT *, used_quantity AS used FROM candidate WHERE live AND max_qty >= 0)
SELECT kind, line_id, membership_id, max_qty, used,
    CASE WHEN used + quantity <= max_qty THEN quantity WHEN used < max_qty THEN max_qty - used ELSE 0 END AS allowed,
    IF(used + quantity <= max_qty OR used < max_qty, 0, 16) AS reason
FROM limited
