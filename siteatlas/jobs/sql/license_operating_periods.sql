-- A license opens a period when none of its site reaches to within 24 hours before it.
WITH span AS (
  SELECT DISTINCT account_number, site_number, license_id, license_start_date AS a, expiration_date AS b
  FROM business_licenses WHERE license_start_date <= expiration_date
),
first AS (
  SELECT DISTINCT account_number, site_number, a FROM span s WHERE NOT EXISTS (
    SELECT 1 FROM span o WHERE o.account_number = s.account_number AND o.site_number IS NOT DISTINCT FROM s.site_number
      AND o.a < s.a AND o.b + INTERVAL 24 HOURS >= s.a)
)
SELECT account_number, site_number, opened, max(b) AS closed, count(DISTINCT license_id) AS n_licenses FROM (
  SELECT s.*, max(f.a) AS opened FROM span s JOIN first f
    ON f.account_number = s.account_number AND f.site_number IS NOT DISTINCT FROM s.site_number AND f.a <= s.a
  GROUP BY ALL
) GROUP BY ALL
