SELECT branch_code, branch_name, branch_street, branch_city, branch_state, coalesce(branch_zip, '99999') AS branch_zip,
       CASE WHEN branch_phone IS NOT NULL THEN '(XXX)' || substr(branch_phone, 1, 3) || '-' || substr(branch_phone, 4, 4) END AS branch_phone,
       last_updated
FROM card_branch_feed
