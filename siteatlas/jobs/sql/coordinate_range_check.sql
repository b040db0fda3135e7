-- Polygons whose every vertex lies within longitude +-180 and latitude +-90.
SELECT 'community_areas' AS layer, community AS feature_id,
       coalesce(list_bool_and(list_transform(flatten(flatten(geometry)),
         lambda v: v IS NOT NULL AND v.x BETWEEN -180 AND 180 AND v.y BETWEEN -90 AND 90)), false) AS in_range
FROM community_areas
UNION ALL
SELECT 'census_tracts', geoid10,
       coalesce(list_bool_and(list_transform(flatten(flatten(geometry)),
         lambda v: v IS NOT NULL AND v.x BETWEEN -180 AND 180 AND v.y BETWEEN -90 AND 90)), false)
FROM census_tracts
