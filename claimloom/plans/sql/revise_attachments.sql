WITH
-- include requests
targeted AS (
    SELECT n.*, [a FOR a IN attachments IF a.validity_to IS NULL
        AND a.attachment_no = try_cast(body ->> 'attachment_no' AS INT)][1] AS target
    FROM naming n JOIN claims USING (claim_id)
    WHERE request_type IN ('update_attachment', 'delete_attachment')
)
SELECT claim_id, target.attachment_no,
    coalesce(arg_max(body ->> 'title', turn) FILTER (request_type = 'update_attachment'), any_value(target.title)) AS title,
    coalesce(arg_max(body ->> 'filename', turn) FILTER (request_type = 'update_attachment'), any_value(target.filename)) AS filename,
    (count(*) FILTER (request_type = 'update_attachment'))::INT AS updates,
    max(requested_at) FILTER (request_type = 'delete_attachment') AS validity_to
FROM targeted t
WHERE target IS NOT NULL AND NOT EXISTS (
    FROM targeted e WHERE e.claim_id = t.claim_id AND e.target.attachment_no = t.target.attachment_no
        AND e.request_type = 'delete_attachment' AND e.turn < t.turn)
GROUP BY 1, 2
