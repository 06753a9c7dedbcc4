WITH
-- include requests
mark(request_type, new_review, new_feedback) AS (
    VALUES ('select_review', 4, NULL), ('skip_review', 2, NULL), ('bypass_review', 16, NULL),
        ('skip_feedback', NULL, 2), ('bypass_feedback', NULL, 16)
)
SELECT claim_id, count(*)::INT AS marks,
    coalesce(arg_max(new_review, turn), any_value(review_status)) AS review_status,
    coalesce(arg_max(new_feedback, turn), any_value(feedback_status)) AS feedback_status,
    min(requested_at) FILTER (new_feedback IS NOT NULL AND prompt IS NOT NULL AND prompt.validity_to IS NULL) AS prompt_closed_at
FROM naming JOIN mark USING (request_type) JOIN claims USING (claim_id)
GROUP BY claim_id
