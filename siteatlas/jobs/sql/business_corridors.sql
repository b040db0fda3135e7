-- Every selected site with the nearest of all street lines, found by comparing it with each.
WITH site AS MATERIALIZED (
  SELECT DISTINCT community, universe_id, black_owned, lon AS px, lat AS py, cos(radians(lat)) AS k FROM <<selected_sites>>
),
line AS MATERIALIZED (
  SELECT DISTINCT pre_dir, upper(street_name) AS street_name, street_type, geometry[i] AS a, geometry[least(i + 1, len(geometry))] AS b
  FROM (SELECT *, unnest(range(1, greatest(len(geometry), 2))) AS i FROM street_segments)
),
place AS MATERIALIZED (SELECT DISTINCT px, py, k FROM site),
pair AS (
  SELECT px, py, pre_dir, street_name, street_type,
         (b.x - a.x) * k AS dx, b.y - a.y AS dy, (px - a.x) * k AS ox, py - a.y AS oy
  FROM place CROSS JOIN line
),
along AS (
  SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE greatest(0, least(1, (ox * dx + oy * dy) / (dx * dx + dy * dy))) END AS t FROM pair
),
nearest AS (
  SELECT px, py, min({'d': round(sqrt((ox - t * dx) * (ox - t * dx) + (oy - t * dy) * (oy - t * dy)), 9),
                      'a': pre_dir, 'b': street_name, 'c': street_type}) AS street
  FROM along GROUP BY px, py
)
SELECT community, street.a AS pre_dir, street.b AS street_name, street.c AS street_type,
       count(DISTINCT universe_id) AS n_sites,
       count(DISTINCT universe_id) FILTER (WHERE black_owned IN ('confirmed', 'likely')) AS n_black_owned
FROM site JOIN nearest USING (px, py)
GROUP BY ALL
