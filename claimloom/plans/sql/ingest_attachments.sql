WITH
-- include requests
upload AS (
    SELECT *, body ->> 'general_type' AS general_type, body ->> 'predefined_type' AS predefined_type,
        body ->> 'document' AS document,
        lower(regexp_extract(body ->> 'url', '^(\w+:)?//([^/?#]*@)?([^/?#:]*)', 3)) AS host
    FROM naming WHERE request_type = 'attach'
),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN general_type IS NULL OR predefined_type IS NULL THEN 'unreadable'
        WHEN claim_id IS NULL THEN 'unknown'
        WHEN general_type NOT IN ('URL', 'FILE') THEN 'bad_general_type'
        WHEN general_type = 'URL' AND (host SIMILAR TO '(.*\.)?(scheme\.example|clinic\.test)') IS NOT TRUE THEN 'domain_refused'
        WHEN general_type = 'FILE'
            AND (document SIMILAR TO '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') IS NOT TRUE THEN 'bad_document'
        WHEN predefined_type <> 'default' THEN 'unknown_type'
        ELSE 'stored' END AS outcome
    FROM upload
)
SELECT request_id, claim_uuid, outcome, IF(outcome = 'stored', host, NULL) AS host
FROM judged WHERE outcome <> 'stored' OR general_type = 'URL'
UNION ALL BY NAME
SELECT request_id, claim_uuid, outcome, strftime(requested_at, '%Y/%m/%d/') || claim_id AS folder,
    octet_length(from_base64(document)) AS size_bytes, sha256(from_base64(document)) AS sha256
FROM judged WHERE outcome = 'stored' AND general_type = 'FILE'
