WITH
-- include requests
uuid_count AS (SELECT request_id, count(*) AS uuids FROM naming GROUP BY request_id)
SELECT requested_at::DATE AS request_date, request_type, count(*) AS requests,
    count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (payload IS NULL OR payload = '') AS without_payload,
    coalesce(sum(uuids), 0)::BIGINT AS named_uuids
FROM request LEFT JOIN uuid_count USING (request_id)
GROUP BY ALL
