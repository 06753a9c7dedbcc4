WITH compared AS (
    SELECT claim_id, m.code AS diagnosis_code, claimed,
        sum(approved) FILTER (date_claimed > '2024-09-01') OVER (PARTITION BY m.code) AS total,
        count(approved) FILTER (date_claimed > '2024-09-01') OVER (PARTITION BY m.code) AS counted
    FROM claims c JOIN medical_codes m ON m.kind = 'diagnosis' AND m.code_id = c.diagnosis_id
    WHERE c.validity_to IS NULL
)
SELECT claim_id, diagnosis_code, claimed, (total / counted)::DECIMAL(38, 9)::DECIMAL(38, 2) AS mean_approved
FROM compared WHERE 2 * claimed * counted > 3 * total
