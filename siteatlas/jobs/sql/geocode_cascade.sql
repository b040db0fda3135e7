-- Each firm's point from the first provider that knows its normalized address.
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
f AS (
  SELECT row_id, trim(regexp_replace(regexp_replace(upper(physical_address), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS s, trim(regexp_replace(regexp_replace(upper(city), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS c, trim(regexp_replace(regexp_replace(upper(state), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')) AS st, substr(trim(regexp_replace(regexp_replace(upper(zip), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), 1, 5) AS z
  FROM certified_firms
)
SELECT f.row_id, w.lat, w.long, w.geo_method FROM f LEFT JOIN win w ON f.s IS NOT NULL AND f.s IS NOT DISTINCT FROM w.s AND f.c IS NOT DISTINCT FROM w.c AND f.st IS NOT DISTINCT FROM w.st AND f.z IS NOT DISTINCT FROM w.z
