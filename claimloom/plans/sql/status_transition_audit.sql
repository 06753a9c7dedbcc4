WITH
-- include workflow
versioned AS (
    SELECT coalesce(legacy_id, claim_id) AS lasting_id, status, validity_from, validity_to,
        row_number() OVER history AS place, status IS DISTINCT FROM lag(status) OVER history AS arrives,
        lead(status) OVER history AS next_status
    FROM claims
    WINDOW history AS (PARTITION BY coalesce(legacy_id, claim_id) ORDER BY validity_to NULLS LAST, claim_id)
),
made AS (
    SELECT lasting_id, status AS from_status, next_status AS to_status,
        date_diff('microsecond', arg_max(validity_from, place) FILTER (arrives)
            OVER (PARTITION BY lasting_id ORDER BY place), validity_to) / 3600e6 AS waited
    FROM versioned QUALIFY status <> next_status
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT lasting_id) AS claim_count,
    bool_or(l.to_status IS NOT NULL) AS legal, avg(waited) AS mean_hours, max(waited) AS max_hours
FROM made LEFT JOIN legal_move l USING (from_status, to_status)
GROUP BY from_status, to_status
