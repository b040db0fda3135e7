-- How each in-city license row gets, or fails to get, its coordinates.
WITH ans AS (
  SELECT trim(regexp_replace(regexp_replace(upper(street), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS s, trim(regexp_replace(regexp_replace(upper(city), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS c, trim(regexp_replace(regexp_replace(upper(state), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS st, substr(trim(regexp_replace(regexp_replace(upper(postalcode), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), 1, 5) AS z,
         provider, lat, long,
         CASE provider WHEN 'census' THEN 1 WHEN 'osm' THEN 2 ELSE 3 END AS rk
  FROM address_points
  WHERE street IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
),
win AS (
  SELECT s, c, st, z, lat, long, provider AS geo_method FROM (
    SELECT *, row_number() OVER (PARTITION BY s, c, st, z ORDER BY rk, lat, long, provider) AS rn FROM ans
  ) WHERE rn = 1
),
lic AS (
  SELECT *, trim(regexp_replace(regexp_replace(upper(address), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS s, trim(regexp_replace(regexp_replace(upper(city), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS c, trim(regexp_replace(regexp_replace(upper(state), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS st, substr(trim(regexp_replace(regexp_replace(upper(zip_code), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), 1, 5) AS z
  FROM business_licenses WHERE city = 'CHICAGO'
),
lic_geo AS (
  SELECT l.id, l.license_id, l.account_number, l.site_number, l.legal_name, l.doing_business_as_name, l.address, l.city, l.state, l.zip_code, l.license_code, l.license_description, l.business_activity_id, l.business_activity, l.application_type, l.license_start_date, l.expiration_date, l.date_issued,
         coalesce(l.latitude, w.lat) AS latitude, coalesce(l.longitude, w.long) AS longitude,
         l.latitude AS orig_latitude, l.longitude AS orig_longitude, w.geo_method
  FROM lic l LEFT JOIN win w ON l.latitude IS NULL AND l.s IS NOT NULL AND l.s IS NOT DISTINCT FROM w.s AND l.c IS NOT DISTINCT FROM w.c AND l.st IS NOT DISTINCT FROM w.st AND l.z IS NOT DISTINCT FROM w.z
),
backfilled AS (
  SELECT id, license_id, account_number, site_number, legal_name, doing_business_as_name, address, city, state, zip_code, license_code, license_description, business_activity_id, business_activity, application_type, license_start_date, expiration_date, date_issued, latitude, longitude FROM lic_geo
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT outcome, count(*) AS n FROM (
  SELECT CASE WHEN orig_latitude IS NOT NULL AND orig_longitude IS NOT NULL THEN 'had_point'
              WHEN orig_latitude IS NOT NULL THEN 'longitude_only_missing'
              WHEN geo_method IS NOT NULL THEN 'geocoded_' || geo_method
              ELSE 'unresolved' END AS outcome
  FROM lic_geo
) GROUP BY outcome
