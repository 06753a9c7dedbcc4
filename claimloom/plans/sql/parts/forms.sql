-- JSON claim forms with the findings of the entry rules. Needs requests.
form_entry AS (
    SELECT
        request_id, entry, entry ->> 'kind' AS kind, entry ->> 'code' AS code,
        try_cast(entry ->> 'line_no' AS INT) AS line_no,
        try_cast(entry ->> 'qty_provided' AS DECIMAL(18, 2)) AS qty_provided,
        try_cast(entry ->> 'price_asked' AS DECIMAL(18, 2)) AS price_asked,
        [c FOR c IN json_extract(entry, '$.components[*]') IF json_type(c) <> 'NULL'] AS components
    FROM (SELECT request_id, unnest(json_extract(body, '$.lines[*]')) AS entry FROM request
          WHERE request_type IN ('enter', 'create', 'update'))
    WHERE json_type(entry) <> 'NULL'
),
form_lines AS (
    SELECT
        e.request_id, count(*) AS line_count, sum(len(components)) AS component_count,
        list(e.kind || ' ' || line_no) FILTER (line_no IS NOT NULL) AS line_nos,
        bool_and(e.kind IS NOT NULL AND e.code IS NOT NULL AND qty_provided + price_asked IS NOT NULL) AS readable,
        bool_or(m.code_id IS NULL) AS unresolved,
        bool_or(m.maximum_qty <> 0 AND qty_provided > trunc(m.maximum_qty)) AS over_maximum,
        bool_or(e.kind = 'service' AND qty_provided > 1 AND coalesce(entry ->> 'explanation', '') = '') AS unexplained,
        sum(CASE WHEN e.kind = 'service' AND m.manual_price THEN m.price
            WHEN e.kind = 'service' AND len(components) > 0 THEN list_sum([
                try_cast(c ->> 'qty_provided' AS DECIMAL(18, 2)) * try_cast(c ->> 'price_asked' AS DECIMAL(18, 2))
                FOR c IN components])
            ELSE qty_provided * price_asked END) AS claimed
    FROM form_entry e
    LEFT JOIN (SELECT DISTINCT ON (kind, code) * FROM medical_codes WHERE validity_to IS NULL ORDER BY code_id) m
        ON m.kind = e.kind AND m.code = e.code
    GROUP BY e.request_id
),
form AS (
    SELECT
        r.*, l.* EXCLUDE (request_id, readable, unresolved),
        (body ->> 'insuree_number') || (body ->> 'facility_code') || (body ->> 'diagnosis_code') IS NOT NULL
            AND try_strptime(body ->> 'date_from', '%Y-%m-%d') IS NOT NULL
            AND try_strptime(body ->> 'date_claimed', '%Y-%m-%d') IS NOT NULL
            AND try_strptime(coalesce(body ->> 'date_to', '2000-01-01'), '%Y-%m-%d') IS NOT NULL
            AND l.readable IS NOT FALSE AS readable,
        list_count(json_extract_string(body, '$.extra_diagnoses[*]')) > 4 AS too_many_diagnoses,
        l.unresolved
            OR NOT EXISTS (FROM insurees WHERE validity_to IS NULL AND insuree_number = (body ->> 'insuree_number'))
            OR NOT EXISTS (FROM facilities WHERE validity_to IS NULL AND code = (body ->> 'facility_code'))
            OR NOT EXISTS (FROM medical_codes WHERE validity_to IS NULL AND kind = 'diagnosis'
                AND code = (body ->> 'diagnosis_code')) AS unresolved
    FROM request r LEFT JOIN form_lines l USING (request_id)
    WHERE request_type IN ('enter', 'create', 'update')
)
