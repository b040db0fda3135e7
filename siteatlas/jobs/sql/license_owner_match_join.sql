-- Every license row joined with every owner-match row of its account.
SELECT l.id, l.license_id, l.account_number, m.match_label, m.match_score
FROM business_licenses l JOIN owner_matches m ON l.account_number = m.account_number
