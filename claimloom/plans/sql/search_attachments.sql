SELECT claim_id,
    [coalesce(a.filename, '') FOR a IN attachments IF a.validity_to IS NULL AND a.general_type = 'FILE'
        AND regexp_matches(a.title, '[iI][nN][vV][oO][iI][cC][eE]') AND regexp_matches(a.mime, '[pP][dD][fF]')
        AND a.attached_on >= '2024-01-01'] AS filenames,
    list_count([a FOR a IN attachments IF a.validity_to IS NULL])::INT AS current_count,
    list_count(attachments)::INT AS version_count
FROM claims
WHERE validity_to IS NULL AND len(filenames) > 0
