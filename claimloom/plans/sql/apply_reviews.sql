WITH
-- include requests
entry AS (
    SELECT request_id, unnest(entries) AS given, generate_subscripts(entries, 1) AS place
    FROM (SELECT request_id, [e FOR e IN json_extract(body, '$.lines[*]') IF json_type(e) <> 'NULL'] AS entries
          FROM request WHERE request_type = 'review')
),
review AS (
    FROM naming
    WHERE request_type = 'review' AND body IS NOT NULL AND claim_id IS NOT NULL
        AND request_id NOT IN (SELECT request_id FROM entry WHERE (given ->> 'line_no') || (given ->> 'status') IS NULL)
),
line_after AS (
    SELECT r.claim_id, r.turn,
        coalesce(arg_max(given ->> 'status', [e.turn, place])::INT, l.status) AS status,
        coalesce(arg_max(given ->> 'rejection_reason', [e.turn, place])::INT, l.rejection_reason, 0) AS reason,
        coalesce(arg_max(given ->> 'qty_approved', [e.turn, place])::DECIMAL(18, 2), qty_approved, qty_provided)
            * coalesce(arg_max(given ->> 'price_approved', [e.turn, place])::DECIMAL(18, 2), price_approved, price_adjusted, price_asked) AS worth
    FROM review r
    JOIN claim_lines l ON l.claim_id = r.claim_id AND l.validity_to IS NULL
    LEFT JOIN (FROM review JOIN entry USING (request_id)) e
        ON e.claim_id = r.claim_id AND e.turn <= r.turn AND (given ->> 'line_no')::INT = l.line_no
    GROUP BY r.claim_id, r.turn, l.kind, l.line_id, l.status, l.rejection_reason,
        qty_approved, qty_provided, price_approved, price_adjusted, price_asked
),
claim_after AS (
    SELECT claim_id, turn, any_value(body) AS body, count(*) FILTER (status = 1) AS passed, count(*) FILTER (status = 2) AS rejected,
        coalesce(sum(worth) FILTER (status = 1 AND reason = 0), 0) AS worth
    FROM review LEFT JOIN line_after USING (claim_id, turn)
    GROUP BY claim_id, turn
)
SELECT claim_id, count(*)::INT AS reviews, arg_max(passed, turn) AS lines_passed, arg_max(rejected, turn) AS lines_rejected,
    IF(min(passed) = 0, 1, c.status) AS status,
    IF(min(passed) = 0 OR c.status = 1, 0, arg_max(worth, turn))::DECIMAL(38, 2) AS approved,
    IF(bool_or((body ->> 'submit_review')::BOOLEAN), 8, c.review_status) AS review_status,
    arg_max_null(body ->> 'adjustment', turn) AS adjustment
FROM claim_after JOIN claims c USING (claim_id)
GROUP BY claim_id, c.status, c.review_status
