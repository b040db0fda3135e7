-- Lowest row_id per (company_name, physical_address); NULL keys compare equal.
SELECT row_id, company_name, physical_address, ethnicity FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name, physical_address ORDER BY row_id) AS rn
  FROM certified_firms
) WHERE rn = 1
