-- Located, de-duplicated, numbered Black-owned certified firms with industry titles.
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
lk AS (
  SELECT regexp_replace(naics_us_code, '^\s+|\s+$', '', 'g') AS naics_code,
         regexp_replace(naics_us_title, '^\s+|\s+$', '', 'g') AS naics_title
  FROM industry_codes WHERE naics_us_code IS NOT NULL AND naics_us_title IS NOT NULL
),
firm_geo AS (
  SELECT f.*, w.lat, w.long FROM (
    SELECT *, trim(regexp_replace(regexp_replace(upper(physical_address), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS s, trim(regexp_replace(regexp_replace(upper(city), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS c, trim(regexp_replace(regexp_replace(upper(state), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS st, substr(trim(regexp_replace(regexp_replace(upper(zip), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), 1, 5) AS z,
           coalesce(substr(regexp_replace(commodity_codes, '[^0-9-]', '', 'g'), 1, 6),
                    substr(regexp_replace(capability, '[^0-9-]', '', 'g'), 1, 6)) AS naics6
    FROM certified_firms WHERE ethnicity IN ('African-American (Black)', 'African American')
  ) f LEFT JOIN win w ON f.s IS NOT NULL AND f.s IS NOT DISTINCT FROM w.s AND f.c IS NOT DISTINCT FROM w.c AND f.st IS NOT DISTINCT FROM w.st AND f.z IS NOT DISTINCT FROM w.z
),
cert_dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name, physical_address ORDER BY row_id) AS rn
    FROM firm_geo WHERE lat IS NOT NULL AND long IS NOT NULL
  ) WHERE rn = 1
),
cert_sites AS (
  SELECT row_number() OVER (ORDER BY phone, email, company_name, physical_address, row_id) AS mwdbe_id,
         d.company_name AS name, d.owner_first, d.owner_last, d.physical_address AS street_address, d.city, d.state,
         (CASE WHEN NOT isnan(TRY_CAST(regexp_replace(d.zip, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND TRY_CAST(regexp_replace(d.zip, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(d.zip, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(d.zip, '^\s+|\s+$', '', 'g') AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(regexp_replace(d.zip, '^\s+|\s+$', '', 'g') AS DOUBLE) AS INTEGER) END) AS zip, d.phone, d.email, d.naics6,
         substr(replace(d.naics6, '-', ''), 1, 4) AS naics4, d.long AS gx, d.lat AS gy
  FROM cert_dedup d
),
cert_titled AS (
  SELECT c.mwdbe_id, 'mwdbe_' || c.mwdbe_id AS universe_id, c.name, c.owner_first, c.owner_last, c.street_address,
         c.city, c.state, c.zip, c.phone, c.email, c.naics6, c.naics4, l4.naics_title AS naics4_title,
         l6.naics_title AS naics6_title, 'mwdbe' AS source, c.gx, c.gy
  FROM cert_sites c LEFT JOIN lk l4 ON c.naics4 = l4.naics_code LEFT JOIN lk l6 ON c.naics6 = l6.naics_code
)
SELECT mwdbe_id, universe_id, name, owner_first, owner_last, street_address, city, state, zip, phone, email,
       naics6, naics4, naics4_title, naics6_title, source, struct_pack(x := gx, y := gy) AS geometry
FROM cert_titled
