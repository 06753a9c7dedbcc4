-- The legal status moves, and what would get each current claim flagged.
legal_move AS (
    SELECT from_status, unnest(allowed) AS to_status
    FROM (VALUES (2, [19]), (4, [8, 16, 22]), (16, [23]), (17, [20]), (18, [20]), (19, [4, 17, 21]), (20, [4, 17, 21]),
        (21, [1, 8, 16, 18, 22]), (22, [1, 8, 16, 18])) moves(from_status, allowed)
),
suspicion AS (
    SELECT
        claim_id,
        (SELECT count(*) FROM checkins s WHERE s.insuree_id = c.insuree_id
            AND s.checked_in_at::DATE BETWEEN c.date_from - 30 AND c.date_from) AS checkin_count,
        coalesce(claimed > 10000, false) AS over_amount
    FROM claims c WHERE validity_to IS NULL
),
flag AS (SELECT *, IF(checkin_count >= 3 OR over_amount, 22, 4) AS next_status FROM suspicion)
