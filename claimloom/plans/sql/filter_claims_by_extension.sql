SELECT claim_id, code, json_ext
FROM claims
WHERE validity_to IS NULL AND CASE WHEN json_valid(json_ext) THEN
    json_extract(json_ext, '$.channel')::VARCHAR = '"mobile"'
    AND json_extract(json_ext, '$.audit.flag')::VARCHAR = 'true' END
