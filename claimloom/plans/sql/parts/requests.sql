-- Each request once with its place in request order, and the uuids that it names with their known claims.
request AS (
    SELECT
        *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
        CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS body
    FROM (SELECT DISTINCT ON (request_id) * FROM claim_requests)
),
known AS (SELECT lower(claim_uuid) AS claim_uuid, min(claim_id) AS claim_id FROM claims WHERE validity_to IS NULL GROUP BY 1),
naming AS (
    SELECT r.*, n.claim_uuid, k.claim_id
    FROM (SELECT DISTINCT request_id, lower(unnest(claim_uuids)) AS claim_uuid FROM request) n
    JOIN request r USING (request_id)
    LEFT JOIN known k USING (claim_uuid)
    WHERE n.claim_uuid IS NOT NULL
)
