SELECT term, staff_id, code, last_name, other_names
FROM (SELECT *, unnest(['eo01', 'VOR', 'É', '%']) AS term FROM staff WHERE staff_role = 'officer')
WHERE contains(lower(code), lower(term)) OR contains(lower(last_name), lower(term))
    OR contains(lower(other_names), lower(term))
