WITH RECURSIVE
-- include visits
spaced AS (
    SELECT l.kind, line_id, billable_id, claim_id, insuree_id, target_date, frequency,
        v.status = 2 AND v.validity_to IS NULL AS entered, v.status > 2 AND l.status = 1 AS received
    FROM claim_lines l
    JOIN visit v USING (claim_id)
    JOIN medical_codes m ON m.kind = l.kind AND m.code_id = l.billable_id
    WHERE frequency > 0 AND l.validity_to IS NULL AND coalesce(l.rejection_reason, 0) = 0
),
step AS (
    SELECT *, row_number() OVER (PARTITION BY insuree_id, kind, billable_id ORDER BY target_date, claim_id) AS step_no,
        (SELECT max({day: h.target_date, id: h.claim_id}) FROM spaced h
         WHERE h.received AND h.insuree_id = s.insuree_id AND h.kind = s.kind AND h.billable_id = s.billable_id
            AND s.target_date - h.target_date BETWEEN 0 AND s.frequency) AS stored_blocker
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM spaced WHERE entered) s
),
walk AS (
    SELECT insuree_id, kind, billable_id, claim_id, step_no, stored_blocker AS blocker,
        IF(stored_blocker IS NULL, {day: target_date, id: claim_id}, NULL) AS accepted
    FROM step WHERE step_no = 1
    UNION ALL
    SELECT s.insuree_id, s.kind, s.billable_id, s.claim_id, s.step_no,
        greatest(s.stored_blocker, IF(s.target_date - w.accepted.day <= s.frequency, w.accepted, NULL)) AS nearest,
        IF(nearest IS NULL, {day: s.target_date, id: s.claim_id}, w.accepted)
    FROM walk w JOIN step s
        ON s.insuree_id = w.insuree_id AND s.kind = w.kind AND s.billable_id = w.billable_id AND s.step_no = w.step_no + 1
)
SELECT kind, line_id, IF(blocker IS NULL, 0, 5) AS reason, blocker.id AS blocked_by
FROM spaced JOIN walk USING (kind, billable_id, claim_id)
