WITH held AS (
    SELECT DISTINCT claim_id, kind || ':' || billable_id AS billable
    FROM claim_lines l JOIN claims c USING (claim_id) WHERE l.validity_to IS NULL AND c.validity_to IS NULL
),
overall AS (SELECT count(DISTINCT claim_id) AS baskets, greatest(5, baskets * 0.002) AS needed FROM held),
singles AS (FROM held QUALIFY count(*) OVER (PARTITION BY billable) >= (SELECT needed FROM overall)),
pairs AS (
    SELECT claim_id, a.billable AS stem, b.billable, a.billable || ',' || b.billable AS members
    FROM singles a JOIN singles b USING (claim_id) WHERE a.billable < b.billable
    QUALIFY count(*) OVER (PARTITION BY a.billable, b.billable) >= (SELECT needed FROM overall)
),
triples AS (
    SELECT claim_id, a.members AS stem, b.billable, a.members || ',' || b.billable AS members
    FROM pairs a JOIN pairs b USING (claim_id, stem) WHERE a.billable < b.billable
    QUALIFY count(*) OVER (PARTITION BY a.members, b.billable) >= (SELECT needed FROM overall)
),
quadruples AS (
    SELECT claim_id, a.members AS stem, b.billable, a.members || ',' || b.billable AS members
    FROM triples a JOIN triples b USING (claim_id, stem) WHERE a.billable < b.billable
    QUALIFY count(*) OVER (PARTITION BY a.members, b.billable) >= (SELECT needed FROM overall)
)
SELECT members AS bundle, len(string_split(members, ','))::INT AS bundle_size, count(*) AS claim_count,
    count(*) / (SELECT baskets FROM overall) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY members
