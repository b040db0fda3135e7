-- Universe sites lying in two or more community areas.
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
),
lic_sites AS (
  SELECT 'licenses_' || b.license_id AS universe_id, b.id, b.license_id, b.account_number, b.site_number,
         coalesce(b.legal_name, b.doing_business_as_name) AS name, b.legal_name, b.doing_business_as_name,
         b.address AS street_address, b.city, b.state, (CASE WHEN NOT isnan(TRY_CAST(regexp_replace(b.zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND TRY_CAST(regexp_replace(b.zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(b.zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(b.zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE)) <= 2147483647 THEN CAST(TRY_CAST(regexp_replace(b.zip_code, '^\s+|\s+$', '', 'g') AS DOUBLE) AS INTEGER) END) AS zip, 'licenses' AS source,
         b.license_code, b.license_description, b.business_activity_id, b.business_activity, m.match_label,
         b.longitude AS gx, b.latitude AS gy
  FROM backfilled b JOIN owner_matches m ON b.account_number = m.account_number
),
est_sites AS (
  SELECT 'infogroup_' || e.abi AS universe_id, e.abi, e.company AS name, e.address_line_1 AS street_address,
         e.city, e.state, e.zipcode AS zip, substr(e.primary_naics_code, 1, 4) AS naics4,
         substr(e.primary_naics_code, 1, 6) AS naics6, l4.naics_title AS naics4_title, l6.naics_title AS naics6_title,
         e.employee_size_5_location, e.sales_volume_9_location, e.year_established, e.subsidiary_number,
         e.parent_number, 'infogroup' AS source, e.longitude AS gx, e.latitude AS gy
  FROM establishments e
  LEFT JOIN lk l4 ON substr(e.primary_naics_code, 1, 4) = l4.naics_code
  LEFT JOIN lk l6 ON substr(e.primary_naics_code, 1, 6) = l6.naics_code
  WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL
),
survey_num AS (
  SELECT row_number() OVER (ORDER BY name, street_address, phonenumber, lat, lng, row_id) AS mapcorps_id, *
  FROM (
    SELECT *, coalesce(buildingnumber, 'NA') || ' ' || coalesce(street, 'NA') || ', ' || coalesce(unit, 'NA')
              AS street_address
    FROM field_survey WHERE placestatus IS NOT NULL AND placestatus <> 'Out of Business'
  )
),
survey_sites AS (
  SELECT mapcorps_id, 'mapcorps_' || mapcorps_id AS universe_id, name, street_address, city, zip, placestatus,
         placetype, placesubtype, privateresidence, mappedyear, phonenumber, 'mapcorps' AS source,
         lng AS gx, lat AS gy
  FROM survey_num WHERE lat IS NOT NULL AND lng IS NOT NULL
),
universe AS (
  SELECT universe_id, name, street_address, city, state, zip, source, 'NAICS' AS biz_activity_classification,
         naics6 AS biz_activity_code, naics6_title AS biz_activity_label, 'confirmed' AS black_owned,
         NULL::VARCHAR AS match_label, NULL::VARCHAR AS doing_business_as_name, owner_first, owner_last, phone, email,
         gx AS lon, gy AS lat
  FROM cert_titled
  UNION ALL
  SELECT universe_id, name, street_address, city, state, zip, source, 'License Code', license_code,
         license_description, 'likely', match_label, doing_business_as_name, NULL, NULL, NULL, NULL, gx, gy
  FROM lic_sites
  UNION ALL
  SELECT universe_id, name, street_address, city, state, zip, source, 'NAICS', naics6, naics6_title,
         'unverified', NULL, NULL, NULL, NULL, NULL, NULL, gx, gy
  FROM est_sites
  UNION ALL
  SELECT universe_id, name, street_address, city, NULL, zip, source, 'PlaceSubType', NULL, placesubtype,
         'confirmed', NULL, NULL, NULL, NULL, phonenumber, NULL, gx, gy
  FROM survey_sites
),
community_rings AS (
  SELECT community, pi, ri, ring FROM (
    SELECT community, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM (
      SELECT community, unnest(geometry) AS poly, generate_subscripts(geometry, 1) AS pi FROM community_areas
    )
  ) WHERE len(ring) >= 3
),
community_edges0 AS (
  SELECT community, pi, ri, ring[i] AS a, ring[(i % len(ring)) + 1] AS b, ring[1] AS o
  FROM (SELECT community, pi, ri, ring, unnest(range(1, len(ring) + 1)) AS i FROM community_rings)
),
community_ringarea AS (
  SELECT community, pi, ri,
         sum((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS area
  FROM community_edges0 GROUP BY community, pi, ri
),
community_edges AS (
  SELECT e.community, e.pi, e.a, e.b,
         CASE WHEN e.ri = 1 THEN sign(r.area) ELSE -sign(r.area) END AS orient
  FROM community_edges0 e JOIN community_ringarea r ON e.community = r.community AND e.pi = r.pi AND e.ri = r.ri
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
    AND NOT (a.x = b.x AND a.y = b.y)
),
community_area AS (
  SELECT community, sum(CASE WHEN ri = 1 THEN abs(area) ELSE -abs(area) END) AS area
  FROM community_ringarea GROUP BY community
),
community_bbox AS (
  SELECT community, min(least(a.x, b.x)) AS minx, max(greatest(a.x, b.x)) AS maxx,
         min(least(a.y, b.y)) AS miny, max(greatest(a.y, b.y)) AS maxy
  FROM community_edges GROUP BY community
),
pts AS (SELECT row_number() OVER () AS pid, * FROM universe),
cand AS (
  SELECT p.pid, e.community, e.pi,
         bool_or(((e.b.x - e.a.x) * (p.lat - e.a.y) - (e.b.y - e.a.y) * (p.lon - e.a.x)) = 0 AND p.lon BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
                 AND p.lat BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y)) AS on_edge,
         sum(CASE WHEN ((e.a.y > p.lat) <> (e.b.y > p.lat)) AND ((((e.b.x - e.a.x) * (p.lat - e.a.y) - (e.b.y - e.a.y) * (p.lon - e.a.x)) > 0) = (e.b.y > e.a.y))
                  THEN 1 ELSE 0 END) AS crossings
  FROM pts p
  JOIN community_bbox bb ON p.lon BETWEEN bb.minx AND bb.maxx AND p.lat BETWEEN bb.miny AND bb.maxy
  JOIN community_edges e ON e.community = bb.community
  GROUP BY p.pid, e.community, e.pi
),
hits AS (
  SELECT pid, community FROM cand GROUP BY pid, community
  HAVING bool_or(on_edge) OR bool_or(crossings % 2 = 1)
),
tagged AS (SELECT p.*, h.community FROM pts p LEFT JOIN hits h ON p.pid = h.pid)
SELECT universe_id, source, lon, lat, count(*) AS n_areas, list_sort(list(community)) AS communities
FROM tagged WHERE community IS NOT NULL GROUP BY pid, universe_id, source, lon, lat HAVING count(*) >= 2
