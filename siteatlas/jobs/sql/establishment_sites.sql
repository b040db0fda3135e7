-- Located establishments with 4- and 6-digit industry titles.
WITH lk AS (
  SELECT regexp_replace(naics_us_code, '^\s+|\s+$', '', 'g') AS naics_code,
         regexp_replace(naics_us_title, '^\s+|\s+$', '', 'g') AS naics_title
  FROM industry_codes WHERE naics_us_code IS NOT NULL AND naics_us_title IS NOT NULL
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
)
SELECT universe_id, abi, name, street_address, city, state, zip, naics4, naics6, naics4_title, naics6_title,
       employee_size_5_location, sales_volume_9_location, year_established, subsidiary_number, parent_number,
       source, struct_pack(x := gx, y := gy) AS geometry
FROM est_sites
