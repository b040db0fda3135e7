-- Open field-survey places, numbered before unlocated rows leave.
WITH survey_num AS (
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
)
SELECT mapcorps_id, universe_id, name, street_address, city, zip, placestatus, placetype, placesubtype,
       privateresidence, mappedyear, phonenumber, source, struct_pack(x := gx, y := gy) AS geometry
FROM survey_sites
